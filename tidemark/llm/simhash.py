"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has a bit set where more than half of the hashes of its
word shingles have it set. Two documents are linked when their fingerprints
differ in at most ``radius`` bits, and every link is found: bit position ``i``
is given a non-zero vector of ``radius + 1`` bits, and table ``v`` compares only
the positions whose vector has an odd product with ``v``. Any ``radius``
positions leave some ``v`` that ignores all of them, so each pair within the
radius agrees in at least one of the ``2 ** (radius + 1) - 1`` tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.rows import select_rows, text_key
from tidemark.llm.scratch import Scratch
from tidemark.llm.text import lower_words, pieces

BITS = 64
HASH_SEED = 42
#: Fingerprints of one bucket that are compared in one go.
BLOCK = 2048


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """XXH64 of each run of ``size`` words, repeats included; a shorter text is
    one shingle, and no words give no hash."""
    digest = xxhash.xxh64_intdigest
    runs = map(b" ".join, zip(*(words[k:] for k in range(size)))) if len(words) >= size else [b" ".join(words)] * bool(words)
    return np.array([digest(run, HASH_SEED) for run in runs], dtype=np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The fingerprint of a document's shingle hashes; 0 for none."""
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].astype("<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, text_key, fingerprint)`` for each row of ``docs``; a null text
    counts as empty. ``text_key`` tells rows with equal ``doc_id`` apart."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            prints = [majority_bits(shingle_hashes(lower_words(t), shingle)) for t in batch["text"].to_pylist()]
            signed = np.array(prints, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(signed)], ["doc_id", "text_key", "fingerprint"]
            )

    rows = docs.select("doc_id", text_key(), "text")
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(scan, f"doc_id {kind}, text_key long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """The compared positions of each table, as signed 64-bit masks."""
    vectors = 2 ** (radius + 1) - 1
    masks = []
    for v in range(1, vectors + 1):
        bits = sum(1 << i for i in range(BITS) if ((i % vectors + 1) & v).bit_count() % 2)
        masks.append(bits - (1 << BITS) if bits >> (BITS - 1) else bits)
    return masks


def spanning_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect just those of ``prints`` that pairs within ``radius``
    connect: at most one for each fingerprint."""
    links, rest = [], prints
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= radius
            if near.any():
                found, rest = rest[near], rest[~near]
                links += [(int(at), int(x)) for x in found]
                queue += list(found)
    return links


def _link_cells(radius: int):
    """Links inside each cell of a partition that is sorted by cell."""

    def emit(links: list[tuple[int, int]]) -> pa.RecordBatch:
        pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, []
        for batch in batches:
            cells = np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in ("band", "bucket", "low", "high")])
            prints = batch["fingerprint"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((cells[1:] != cells[:-1]).any(axis=1)) + 1
            links: list[tuple[int, int]] = []
            for start, end in zip([0, *cuts], [*cuts, len(prints)]):
                cell = tuple(cells[start])
                if cell != last:
                    if held:
                        links += spanning_links(np.concatenate(held), radius)
                    last, held = cell, []
                held.append(prints[start:end])
            yield emit(links)
        if held:
            yield emit(spanning_links(np.concatenate(held), radius))

    return scan


def links_within(prints: DataFrame, radius: int = 3, block: int = BLOCK) -> DataFrame:
    """Links ``(a, b)`` between the distinct values of ``fingerprint`` that
    connect the same groups as all pairs within ``radius`` bits.

    Only buckets with two members or more are looked at. One with more than
    ``block`` members is dealt into blocks, and each pair of its blocks is a cell
    of its own, so the largest task holds about ``2 * block`` fingerprints
    however large the bucket is, and no pair is left out.
    """
    tables = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in covering_masks(radius)])
    keyed = prints.select("fingerprint", F.posexplode(tables).alias("band", "bucket"))
    shared = keyed.groupBy("band", "bucket").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / block).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    cells = (
        keyed.join(shared, ["band", "bucket"])
        .select("band", "bucket", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select(
            F.col("band").cast("long"), "bucket", "fingerprint",
            F.least("own", "other").cast("long").alias("low"), F.greatest("own", "other").cast("long").alias("high"),
        )
    )
    cell = ["band", "bucket", "low", "high"]
    spread = cells.repartition(*cell).sortWithinPartitions(*cell, "fingerprint")
    return spread.mapInArrow(_link_cells(radius), "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``text_key``,
    ``fingerprint``, ``component_id``, the smallest ``doc_id`` that a chain of
    links reaches, and ``root``, the group's smallest fingerprint.

    Texts without words share fingerprint zero and are linked like any others.
    A null ``doc_id`` is grouped by its text, but names a group only where no
    other id is in it. Equal rows give equal results; an empty table gives none.
    Other columns of ``docs`` are not read.
    """
    with Scratch(docs.sparkSession) as scratch:
        rows = scratch.write(fingerprints(docs, shingle), "fingerprints")
        first = scratch.write(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
        links = scratch.write(links_within(first, radius), "links")
        roots = connected_components(links, scratch).withColumnRenamed("node", "fingerprint")
        rooted = first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
        smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
        named = rooted.join(smallest, "root").select("fingerprint", "component_id", "root")
        return scratch.keep(rows.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id", "root"))


def one_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that with the smallest
    ``doc_id``; columns as given."""
    groups = near_duplicate_groups(docs, shingle, radius)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    kept = groups.groupBy("root").agg(first).select("first.doc_id", "first.text_key")
    return select_rows(docs, kept, "left_semi").dropDuplicates(["doc_id", "text"])
