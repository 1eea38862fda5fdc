"""Mixing sources to target weights without sorting documents.

Each document gets a fixed pseudo-random ticket. A source's share of the mix is
whole passes over its documents plus those whose ticket lies under a threshold.
The threshold comes from word counts summed by ranges of tickets: the range in
which the budget runs out is known from one histogram, only that range is summed
again more finely, and so on until it holds one ticket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.rows import text_key
from tidemark.llm.scratch import Scratch

TICKET_BITS = 48
#: Bits of the ticket that one histogram tells apart.
STEP_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def word_count() -> Column:
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")


def ticket() -> Column:
    return F.xxhash64("doc_id", text_key()).bitwiseAND(F.lit((1 << TICKET_BITS) - 1))


def _ranked(sources: DataFrame, scratch: Scratch) -> DataFrame:
    """Each source's ``place`` in code point order, null last, from 0. Ranges of
    sources are numbered side by side."""
    order = [F.col("source").isNull(), F.col("source")]
    parts = scratch.write(sources.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "sources")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return parts.join(before, "part").select("source", "source_size", (F.col("before") + inside - 1).alias("place"))


def _with_targets(ranked: DataFrame, weights: Sequence[int], total: float, most: float) -> DataFrame:
    """Share ``total`` times all words by weight. A source stops at ``most`` times
    its size, and what it leaves is shared again until none is above."""
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights)).cast("int"))
    sources = ranked.withColumns({"weight": weight, "limit": most * F.col("source_size")})
    level, full = 0.0, -1
    budget = min(total, most) * (sources.agg(F.sum("source_size")).first()[0] or 0)
    while True:
        filled = level * F.col("weight") >= F.col("limit")
        now = sources.agg(
            F.count_if(filled), F.sum(F.when(filled, F.col("limit"))), F.sum(F.when(~filled, F.col("weight")))
        ).first()
        if now[0] == full or not now[2]:
            break
        full, level = now[0], (budget - (now[1] or 0.0)) / now[2]
    return sources.withColumn("target", F.least("limit", F.lit(level) * F.col("weight"))).drop("limit")


def _with_thresholds(sources: DataFrame, rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Each source's ``passes`` and the ``threshold`` under which tickets count once more."""
    passes = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    # What is left to find, and the range of tickets in which it runs out.
    open_at = sources.withColumn("passes", passes).withColumns(
        {"rest": F.col("target") - F.col("passes") * F.col("source_size"), "threshold": F.lit(0).cast("long")}
    )
    open_at = scratch.write(open_at, "sources")
    for shift in range(TICKET_BITS - STEP_BITS, -1, -STEP_BITS):
        at = F.shiftright("ticket", shift).alias("at")
        start = open_at.select(F.col("source").alias("of"), F.shiftright("threshold", shift + STEP_BITS).alias("range"))
        same = F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("ticket", shift + STEP_BITS) == F.col("range"))
        sums = rows.join(start, same, "left_semi").groupBy("source", at).agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
        upto = Window.partitionBy("source").orderBy("at")
        found = (
            sums.withColumn("upto", F.sum("words").over(upto))
            .join(open_at.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of")))
            .where("upto > rest and upto - words <= rest and words > 0")
            .select("of", "at", "words", "docs", (F.col("rest") - F.col("upto") + F.col("words")).alias("left"))
        )
        # At the last range, its documents count if that comes nearer to the target.
        found = scratch.write(found, "ranges")
        last = shift == 0 or (found.agg(F.max("docs")).first()[0] or 0) <= 1
        taken = F.when(F.lit(last) & (2 * F.col("left") >= F.col("words")), 1).otherwise(0)
        moved = F.shiftleft(F.col("at") + taken, shift)
        kept = [c for c in open_at.columns if c not in ("rest", "threshold")]
        open_at = scratch.write(
            open_at.join(found, F.col("source").eqNullSafe(F.col("of")), "left").select(
                *kept, F.coalesce("left", F.lit(0.0)).alias("rest"), F.coalesce(moved, "threshold").alias("threshold")
            ),
            "sources",
        )
        if last:
            break
    return open_at


def source_shares(
    docs: DataFrame, weights: Sequence[int] = (5, 2, 1), total: float = 1.5, most: float = 2.0
) -> tuple[DataFrame, DataFrame]:
    """The table of sources, with ``source_size``, ``target``, ``passes`` and
    ``threshold``, and the table of documents with ``size`` and ``ticket``.

    Sizes are words; a null text has none. Sources in code point order (null
    last) take ``weights`` in turn. Equal rows share a ticket, so they are taken
    together; results don't depend on partitions or on the run. An empty table
    gives empty ones.
    """
    with Scratch(docs.sparkSession) as scratch:
        rows = scratch.keep(docs.select("doc_id", "source", word_count().alias("size"), ticket().alias("ticket")), "sizes")
        sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
        targets = scratch.write(_with_targets(scratch.write(_ranked(sizes, scratch), "ranked"), weights, total, most), "targets")
        return scratch.keep(_with_thresholds(targets, rows, scratch), "shares"), rows


def _times() -> Column:
    return F.col("passes") + (F.col("ticket") < F.col("threshold")).cast("long")


def mix(docs: DataFrame, **shares: object) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` of its source, and ``taken``, its words in the mix
    with repeats counted."""
    sources, rows = source_shares(docs, **shares)
    named = sources.withColumnRenamed("source", "of")
    joined = rows.join(named, F.col("source").eqNullSafe(F.col("of")))
    return joined.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * _times()).alias("taken"))


def mixed_documents(docs: DataFrame, **shares: object) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as it takes them; columns as given."""
    sources, _ = source_shares(docs, **shares)
    named = sources.select(F.col("source").alias("__of"), "passes", "threshold")
    named = named.select("__of", F.struct("passes", "threshold").alias("__share"))
    times = F.col("__share.passes") + (ticket() < F.col("__share.threshold")).cast("long")
    joined = docs.join(named, docs["source"].eqNullSafe(F.col("__of"))).withColumn("__times", times.cast("int"))
    repeated = joined.where("__times > 0").withColumn("__time", F.explode(F.sequence(F.lit(1), "__times")))
    return repeated.select(*[docs[c] for c in docs.columns])
