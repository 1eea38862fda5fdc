"""Jobs over API response documents and organisation edge tables.

``api_docs`` holds paged API responses as JSON text; ``node_edges`` holds
``(name, parent)`` edges of organisation, department and team forests in the
order they were recorded (``seq``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import documents as D
from tidemark.operators.hierarchy import build_hierarchy as _build_hierarchy
from tidemark.operators.hierarchy import path_nodes, render_nested
from tidemark.operators.scan import Measure, prefix_scan
from tidemark.session import checkpoint_dir
from tidemark.sources.tables import read_table


def _api_docs(spark: SparkSession, tables: str, wrap: str | None = None) -> tuple[DataFrame, DataFrame]:
    return D.parse_documents(read_table(spark, tables, "api_docs"), "doc_id", "body", wrap)


def api_doc_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine: bodies that are not JSON objects."""
    return _api_docs(spark, tables)[1]


def flatten_api_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Leaf rows ``(doc_id, path, value)`` through nested objects; arrays stay whole."""
    return D.object_leaves(_api_docs(spark, tables)[0])


def _indexed(spark: SparkSession, tables: str) -> DataFrame:
    return D.all_leaves(_api_docs(spark, tables)[0])


def flatten_api_indexed(spark: SparkSession, tables: str) -> DataFrame:
    """Every leaf through objects and arrays, keyed like ``data.records[0].id``."""
    return _indexed(spark, tables).select("doc_id", D.render_key(F.col("path")).alias("key"), "value")


def flatten_keep_arrays(spark: SparkSession, tables: str) -> DataFrame:
    """Objects flattened to dotted keys, arrays kept with their objects flattened;
    a document that is not an object is first wrapped as ``{"root": doc}``."""
    return D.flatten_keep_arrays(_api_docs(spark, tables, wrap="root")[0])


def unflatten_api_docs(spark: SparkSession, tables: str) -> DataFrame:
    """Nested documents rebuilt from the indexed leaf rows; a document without
    leaves is ``{}``."""
    return D.with_empty_documents(unflatten(flatten_api_indexed(spark, tables)), _api_docs(spark, tables)[0])


def unflatten(rows: DataFrame) -> DataFrame:
    """Rebuild ``(doc_id, doc)`` from ``(doc_id, key, value)`` indexed leaf rows."""
    leaves = rows.select("doc_id", D.parse_key(F.col("key")).alias("path"), "value")
    return D.assemble(leaves)


def _key_lists(spark: SparkSession, tables: str) -> DataFrame:
    leaves = _indexed(spark, tables)
    keys = F.transform(F.filter("path", lambda s: s["key"].isNotNull()), lambda s: s["key"])
    return leaves.select(keys.alias("keys"))


def api_key_tree_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct field-path tree nodes of all API documents, identified by full path."""
    return path_nodes(_key_lists(spark, tables))


def api_key_hierarchy_json(spark: SparkSession, tables: str) -> DataFrame:
    """The field-path tree as nested JSON per top-level key, children by name."""
    nodes = api_key_tree_edges(spark, tables)
    return render_nested(nodes.select(F.get("node_path", F.lit(0)).alias("root"), F.col("node_path").alias("ranks"), "name"))


def build_hierarchy(spark: SparkSession, tables: str, max_depth: int = 64) -> DataFrame:
    """Every node reachable from a root of the edge forest, with root, depth and path."""
    edges = read_table(spark, tables, "node_edges")
    return _build_hierarchy(edges, max_depth=max_depth).select("path", "node", "root", F.col("depth").cast("int"))


def hierarchy_json(spark: SparkSession, tables: str, max_depth: int = 64) -> DataFrame:
    """One nested JSON document per root; children in the order their edge was
    first recorded, ties by name."""
    nodes = _build_hierarchy(read_table(spark, tables, "node_edges"), max_depth=max_depth, rank=F.col("seq"))
    return render_nested(nodes.select("root", "ranks", F.col("node").alias("name")))


def api_doc_updates(spark: SparkSession, tables: str) -> DataFrame:
    """The fields to set and unset that turn an endpoint's previous response into
    the next one, keyed like ``data.records.0.id``. Responses that are no JSON
    objects, or have a dot in a member name, go to :func:`api_doc_update_rejects`."""
    return updates_of(read_table(spark, tables, "api_docs"))


def updates_of(docs: DataFrame) -> DataFrame:
    """:func:`api_doc_updates` of ``(doc_id, endpoint, body)`` rows."""
    checkpoint_dir(docs.sparkSession)
    accepted = D.parse_documents(docs, "doc_id", "body")[0]
    leaves = D.all_leaves(accepted).select(
        "doc_id", D.dotted_key(F.col("path")).alias("key"), D.plain_number(F.col("value")).alias("value"), D.has_dotted_name(F.col("path")).alias("dotted")
    ).checkpoint(eager=True)
    dotted = leaves.where("dotted").select("doc_id").distinct()
    usable = docs.select("doc_id", "endpoint").join(accepted.select("doc_id"), "doc_id", "left_semi").join(dotted, "doc_id", "left_anti")
    versions = prefix_scan(usable, [Measure("previous_id", "max", F.col("doc_id"))], ["doc_id"], ["endpoint"], inclusive=False, materialize=True)
    return D.document_updates(leaves.join(dotted, "doc_id", "left_anti").select("doc_id", "key", "value"), versions)


def api_doc_update_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Responses that :func:`api_doc_updates` leaves out: ``(doc_id, body)``."""
    docs = read_table(spark, tables, "api_docs")
    accepted, rejected = D.parse_documents(docs, "doc_id", "body")
    dotted = D.all_leaves(accepted).where(D.has_dotted_name(F.col("path"))).select("doc_id").distinct()
    return rejected.unionByName(docs.join(dotted, "doc_id", "left_semi").select("doc_id", "body"))
