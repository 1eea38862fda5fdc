"""Distinct counts in fixed memory, on made-up ids."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_streaming import _run
from tidemark.operators.scan import Measure
from tidemark.streaming.carried import KeyedTable, start_running
from tidemark.streaming.outputs import read_batches
from tidemark.streaming.seen_ids import BloomFilter, new_ids


def hashes(n, seed):
    return np.random.default_rng(seed).integers(-(2**63), 2**63, (2, n), dtype=np.int64)


def test_filter_knows_its_ids_and_keeps_its_error_rate():
    seen, size = BloomFilter(20_000, 0.01), BloomFilter(20_000, 0.01).bits.nbytes
    for part in np.split(hashes(20_000, 1), 20, axis=1):
        seen.add(*part)
    again = BloomFilter(20_000, 0.01, seen.packed())
    assert again.bits.nbytes == size
    assert not again.add(*hashes(20_000, 1)).any()
    taken_for_known = 1 - BloomFilter(20_000, 0.01, seen.packed()).add(*hashes(2_000, 2)).mean()
    assert taken_for_known < 0.02


def test_merged_filters_know_both_sides():
    a, b = BloomFilter(1_000, 0.01), BloomFilter(1_000, 0.01)
    a.add(*hashes(400, 1))
    b.add(*hashes(400, 2))
    a.merge(b)
    assert not a.add(*hashes(400, 1)).any() and not a.add(*hashes(400, 2)).any()
    with pytest.raises(ValueError):
        a.merge(BloomFilter(5_000, 0.01))


def test_counts_of_new_ids_across_a_restart(spark, tmp_path):
    """Ids come several times, within a batch and again after the restart."""
    incoming, out, state, checkpoint = (str(tmp_path / x) for x in ("in", "out", "state", "checkpoint"))
    key = F.when(F.col("id") % 10 < 8, "busy").when(F.col("id") % 10 == 8, "quiet")
    rows = spark.range(12_000).select(key.alias("k"), F.when(F.col("id") % 97 > 0, F.col("id") % 6_000).alias("v"), F.col("id").alias("n"))
    for part in (rows.where("n < 5000"), rows.where("n >= 3000")):
        part.coalesce(1).write.mode("append").parquet(incoming)
        stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(incoming)
        found = new_ids(stream, ["k"], "v", capacity=6_000, error_rate=0.01, slices=4)
        _run([start_running(found, [Measure("distinct_so_far", "count", F.lit(1))], ["v"], ["k"], out, state, checkpoint, trigger={"availableNow": True})])
    written = read_batches(spark, out)
    assert written.count() == written.select("k", "v").distinct().count()
    counts = {r["k"]: r["distinct_so_far"] for r in KeyedTable(state, ["k"]).before(rows, 1 << 40).collect()}
    exact = {r["k"]: r["n"] for r in rows.groupBy("k").agg(F.count_distinct("v").alias("n")).collect()}
    assert counts.keys() == exact.keys() == {"busy", "quiet", None}
    assert all(0.98 * exact[k] <= counts[k] <= exact[k] for k in exact)
