"""Store writes with a commit step, into a store made of files."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tidemark.sinks import stores


def file_store(folder):
    """A factory of clients that keep each part in a file and the published ones in a list."""

    class Client:
        def begin(self, part):
            self.part = part

        def _add(self, kind, rows):
            with open(f"{folder}/{self.part}.part", "a") as f:
                f.writelines(json.dumps([kind, *row]) + "\n" for row in rows)

        def hset(self, name, mapping):
            self._add("hash", [(name, *x) for x in mapping.items()])

        def bulk_index(self, index, docs):
            self._add("doc", [(index, *x) for x in docs])

        def put_cells(self, cells):
            self._add("cell", cells)

        def publish(self, parts):
            with open(f"{folder}/new", "w") as f:
                json.dump(sorted({*published(folder), *parts}), f)
            os.replace(f"{folder}/new", f"{folder}/published")

        def discard(self, parts):
            for part in parts:
                if os.path.exists(f"{folder}/{part}.part"):
                    os.remove(f"{folder}/{part}.part")

    return Client


def published(folder):
    if not os.path.exists(f"{folder}/published"):
        return []
    with open(f"{folder}/published") as f:
        return json.load(f)


def visible(folder):
    files = [f"{folder}/{p}.part" for p in published(folder)]
    return sorted(tuple(json.loads(line)) for p in files if os.path.exists(p) for line in open(p))


def test_all_three_writers_publish_everything_at_the_end(spark, tmp_path):
    rows = spark.range(500, numPartitions=4).select(F.col("id").cast("string").alias("id"))
    folder = str(tmp_path)
    stores.write_kv_hash(rows.select(F.lit("h").alias("hash_name"), F.col("id").alias("field"), F.lit("v").alias("value")), file_store(folder), 50, commit=True)
    assert visible(folder) == sorted(("hash", "h", str(i), "v") for i in range(500))
    stores.write_search_docs(rows.select(F.col("id").alias("doc_id"), F.lit("i").alias("index_name"), F.lit("{}").alias("source")), file_store(folder), commit=True)
    cells = rows.select(F.col("id").alias("row_key"), F.lit("f").alias("family"), F.lit("q").alias("qualifier"), F.lit("v").alias("value"))
    stores.write_wide_cells(cells, file_store(folder), commit=True)
    assert len(visible(folder)) == 1500
    stores.write_wide_cells(cells.limit(0), file_store(folder), commit=True)
    assert len(visible(folder)) == 1500


def test_a_failed_task_leaves_nothing_visible(spark, tmp_path):
    folder = str(tmp_path)
    failing = F.when(F.col("id") == 399, F.raise_error("broken row")).otherwise("v")
    rows = spark.range(400, numPartitions=4).select(F.lit("h").alias("hash_name"), F.col("id").cast("string").alias("field"), failing.cast("string").alias("value"))
    with pytest.raises(Exception, match="broken row"):
        stores.write_kv_hash(rows, file_store(folder), 10, commit=True)
    assert visible(folder) == []


def test_a_client_that_fails_drops_its_part(spark, tmp_path):
    folder = str(tmp_path)
    base = file_store(folder)

    class Failing(base):
        def hset(self, name, mapping):
            super().hset(name, mapping)
            if "7" in mapping:
                raise OSError("connection lost")

    rows = spark.range(40, numPartitions=1).select(F.lit("h").alias("hash_name"), F.col("id").cast("string").alias("field"), F.lit("v").alias("value"))
    with pytest.raises(Exception, match="connection lost"):
        stores.write_kv_hash(rows, Failing, 5, commit=True)
    assert [x for x in os.listdir(folder) if x.endswith(".part")] == []
