import itertools
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm.helpers import documents, prose
from tidemark.llm import sharding


def test_the_curve_steps_to_a_neighbour_and_meets_every_cell(spark):
    for dimensions, bits in [(1, 4), (2, 4), (3, 3), (4, 2)]:
        cells = list(itertools.product(range(1 << bits), repeat=dimensions))
        names = [f"c{i}" for i in range(dimensions)]
        table = spark.createDataFrame(cells, ", ".join(f"{n} int" for n in names))
        rows = table.withColumn("at", sharding.curve_index([F.col(n) for n in names], bits)).orderBy("at").collect()
        assert [r["at"] for r in rows] == list(range(len(cells)))
        assert all(sum(abs(x - y) for x, y in zip(a[:-1], b[:-1])) == 1 for a, b in zip(rows, rows[1:]))


def table(spark):
    """Two thirds of the rows share a source; some values are null."""
    texts = [prose(i, 1 + i % 50) for i in range(900)] + [None, "", prose(3), prose(3)]
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") % 3 > 0, "hot").when(F.col("doc_id") % 11 > 0, F.concat(F.lit("s"), F.col("doc_id") % 7)))
    return docs.withColumn("size", F.coalesce(F.length("text"), F.lit(0)))


def test_shards_have_equally_many_rows_and_narrow_ranges(spark):
    docs = table(spark)
    placed = sharding.shard(docs, ["source", "size"], 16)
    assert placed.columns == [*docs.columns, "shard", "slot"]
    rows = placed.collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(16)) and {len(s) for s in slots.values()} <= {56, 57}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    ranges = [(min(r["size"] for r in rows if r["shard"] == s), max(r["size"] for r in rows if r["shard"] == s)) for s in slots]
    assert sum(low <= 150 <= high for low, high in ranges) <= 8
    again = sharding.shard(docs.repartition(5), ["source", "size"], 16)
    assert {(r["doc_id"], r["shard"], r["slot"]) for r in again.collect()} == {(r["doc_id"], r["shard"], r["slot"]) for r in rows}


def test_weights_give_shards_of_equal_sums(spark):
    rows = sharding.shard(table(spark), ["source", "size"], 7, weight=F.col("size") + 8).collect()
    sums = Counter()
    for r in rows:
        sums[r["shard"]] += r["size"] + 8
    assert max(sums.values()) - min(sums.values()) <= 2 * (max(r["size"] for r in rows) + 8)


def test_more_shards_than_rows_and_no_rows(spark):
    docs = documents(spark, ["a", None, "a"]).withColumn("doc_id", F.lit(1))
    assert [r["slot"] for r in sharding.shard(docs, ["text"], 9).collect()] == [0, 0, 0]
    assert sharding.shard(docs.limit(0), ["text", "lang"], 9).count() == 0


def test_files_hold_whole_rows_of_their_shard(spark, tmp_path):
    docs = table(spark)
    sharding.write_shards(docs, str(tmp_path / "shards"), ["source", "size"], 4)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(r["count"] for r in back.groupBy("shard").count().collect()) == [226, 226, 226, 226]
    assert back.drop("shard").exceptAll(docs).count() == 0 == docs.exceptAll(back.select(docs.columns)).count()
