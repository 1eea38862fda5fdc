"""Flattening and rebuilding JSON documents held in a text column.

Documents are parsed once into ``VARIANT`` values and walked with a recursive
CTE over ``variant_explode``: each recursion step expands one level of every
document in parallel, so no document, and no set of documents, passes through
a single task or the Spark driver. Paths travel as arrays of segments
``struct<key: string, pos: int>`` (``key`` for object members, ``pos`` for
array elements), so a key that contains a dot stays one segment.

Rebuilding sorts a document's leaves by path and writes the brackets that open
and close between neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.json import enclosed
from tidemark.session import checkpoint_dir

SEGMENT = "struct<key: string, pos: int>"
#: The JSON parser reads no deeper documents.
DEFAULT_MAX_DEPTH = 1000


def _allow_large_recursion(spark: SparkSession) -> None:
    # The default row cap of recursive CTEs is a safety net for interactive
    # use; a walk over a whole table produces as many rows as it has leaves.
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")


def parse_documents(docs: DataFrame, id_col: str, json_col: str, wrap_non_objects: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into ``(accepted, rejected)`` by whether ``json_col``
    parses as a JSON object. Accepted rows are ``(doc_id, v VARIANT)``.

    With ``wrap_non_objects`` a valid non-object document is accepted as
    ``{wrap_non_objects: document}``.
    """
    v = F.try_parse_json(enclosed(F.col(json_col), "0"))
    # Parsed inside a one-element generator so filters cannot copy the parse.
    parsed = docs.select(F.col(id_col).alias("doc_id"), F.col(json_col).alias("__raw"), F.explode(F.array(v)).alias("v"))
    whole = F.try_variant_get("v", "$[1]", "int").isNotNull() & F.try_variant_get("v", "$[2]", "int").isNull()
    parsed = parsed.withColumn("v", F.when(whole, F.try_variant_get("v", "$[0]", "variant")))
    # Valid JSON whose first non-blank character is a brace is an object.
    is_object = F.col("v").isNotNull() & F.col("__raw").rlike(r"^[ \t\n\r]*\{")
    if wrap_non_objects:
        wrapped = F.when(is_object, F.col("v")).when(
            F.col("v").isNotNull(), F.parse_json(F.concat(F.lit('{"'), F.lit(wrap_non_objects), F.lit('":'), F.to_json(F.col("v")), F.lit("}")))
        )
        accepted = parsed.where(F.col("v").isNotNull()).select("doc_id", wrapped.alias("v"))
        rejected = parsed.where(F.col("v").isNull()).select("doc_id", F.col("__raw").alias("body"))
        return accepted, rejected
    accepted = parsed.where(is_object).select("doc_id", "v")
    rejected = parsed.where(~is_object).select("doc_id", F.col("__raw").alias("body"))
    return accepted, rejected


def walk(parsed: DataFrame, through_arrays: bool, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """Every node below the root of each ``(doc_id, v)`` document, with its
    ``path`` of segments, its ``value`` as compact JSON text and a ``kind``
    (``object``, ``array`` or ``scalar``; JSON null is a scalar).

    Without ``through_arrays`` the walk descends objects only, so array
    elements are not visited.
    """
    spark = parsed.sparkSession
    _allow_large_recursion(spark)
    descend = "" if through_arrays else "WHERE e.key IS NOT NULL"
    nodes = spark.sql(
        f"""
        WITH RECURSIVE node(doc_id, path, v) MAX RECURSION LEVEL {max_depth + 1} AS (
          SELECT doc_id, CAST(array() AS ARRAY<{SEGMENT}>), v FROM {{docs}}
          UNION ALL
          SELECT n.doc_id,
                 concat(n.path, array(named_struct('key', e.key, 'pos', CASE WHEN e.key IS NULL THEN CAST(e.pos AS INT) END))),
                 e.value
          FROM node n, LATERAL variant_explode(n.v) e
          {descend}
        )
        SELECT doc_id, path, value
        FROM node LATERAL VIEW explode(array(to_json(v))) rendered AS value
        WHERE size(path) > 0
        """,
        docs=parsed,
    )
    kind = (
        F.when(F.col("value").startswith("{"), F.lit("object"))
        .when(F.col("value").startswith("["), F.lit("array"))
        .otherwise(F.lit("scalar"))
    )
    return nodes.withColumn("kind", kind)


def object_leaves(parsed: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """Leaves of the object structure: every non-object value reached through
    objects only (scalars, null and whole arrays). Empty objects give nothing.
    Returns ``(doc_id, path ARRAY<STRING>, value)``."""
    nodes = walk(parsed, through_arrays=False, max_depth=max_depth)
    return nodes.where(F.col("kind") != "object").select(
        "doc_id", F.transform("path", lambda s: s["key"]).alias("path"), "value"
    )


def all_leaves(parsed: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """Leaves of the full structure: scalars, null, ``[]`` and ``{}``, with
    their segment paths. Returns ``(doc_id, path ARRAY<SEGMENT>, value)``."""
    nodes = walk(parsed, through_arrays=True, max_depth=max_depth)
    leaf = (F.col("kind") == "scalar") | F.col("value").isin("[]", "{}")
    return nodes.where(leaf).select("doc_id", "path", "value")


_SPECIAL = r'[.\[\]"]'


def render_key(path: Column) -> Column:
    """``a.b[0].c`` from segments; an empty key, or one containing ``.``, ``[``,
    ``]`` or a quote, is written ``["key"]`` with JSON escaping."""
    parts = F.transform(
        path,
        lambda s, i: F.when(s["key"].isNull(), F.concat(F.lit("["), s["pos"].cast("string"), F.lit("]")))
        .when(s["key"].rlike(_SPECIAL) | (s["key"] == ""), F.to_json(F.array(s["key"])))
        .when(i == 0, s["key"])
        .otherwise(F.concat(F.lit("."), s["key"])),
    )
    return F.array_join(parts, "")


_TOKEN = r'\["(?:[^"\\]|\\.)*"\]|\[[0-9]+\]|[^.\[\]]+'


def parse_key(key: Column) -> Column:
    """Segments of a key rendered by :func:`render_key`."""
    tokens = F.regexp_extract_all(key, F.lit(_TOKEN), 0)
    no_key = F.lit(None).cast("string")
    no_pos = F.lit(None).cast("int")
    return F.transform(
        tokens,
        lambda t: F.when(t.startswith('["'), F.struct(F.get_json_object(t, "$[0]").alias("key"), no_pos.alias("pos")))
        .when(t.startswith("["), F.struct(no_key.alias("key"), F.regexp_extract(t, r"^\[([0-9]+)\]$", 1).cast("int").alias("pos")))
        .otherwise(F.struct(t.alias("key"), no_pos.alias("pos"))),
    )


def json_string(text: Column) -> Column:
    """``text`` as a quoted, escaped JSON string literal."""
    return F.regexp_replace(F.to_json(F.array(text)), r"^\[|\]$", "")


def joined_in_order(pieces: DataFrame, key: str, order: str, text: Column) -> DataFrame:
    """The ``text`` of each ``key``'s rows, one after another."""
    sorted_texts = F.array_sort(F.collect_list(F.struct(F.col(order).alias("at"), text.alias("text"))))["text"]
    return pieces.groupBy(key).agg(F.array_join(sorted_texts, "").alias("doc"))


def assemble(leaves: DataFrame) -> DataFrame:
    """Rebuild one JSON text per document from ``(doc_id, path, value)`` leaves.

    In the order of their paths, leaves of the same object or array are neighbours.
    So each leaf can tell from the paths beside it which brackets open before it and
    which close after it, and the document is these pieces in a row. It takes one
    shuffle, however deep the documents are. A leaf with an empty path is the whole
    document.
    """
    order = Window.partitionBy("doc_id").orderBy("path")
    beside = {"__before": F.lag("path").over(order), "__after": F.lead("path").over(order), "__at": F.row_number().over(order)}

    def parting(other: str) -> Column:
        """The number of the segment in which the path leaves the ``other`` one, from 1; 0 without another."""
        differs = F.array_position(F.zip_with("path", other, lambda a, b: a.eqNullSafe(b)), F.lit(False))
        return F.coalesce(F.nullif(differs, F.lit(0)), F.when(F.col(other).isNotNull(), F.size("path")), F.lit(0)).cast("int")

    def label(segment: Column) -> Column:
        return F.when(segment["key"].isNull(), "").otherwise(F.concat(json_string(segment["key"]), F.lit(":")))

    is_array = lambda segment: segment["key"].isNull()
    below = lambda parting: F.slice("path", F.col(parting) + 1, F.size("path"))
    opened = F.transform(below("__opens_at"), lambda s: F.concat(F.when(is_array(s), "[").otherwise("{"), label(s)))
    closed = F.transform(F.reverse(below("__closes_at")), lambda s: F.when(is_array(s), "]").otherwise("}"))
    sibling = F.when(F.col("__opens_at") > 0, F.concat(F.lit(","), label(F.get("path", F.col("__opens_at") - 1)))).otherwise("")
    text = F.concat(sibling, F.array_join(opened, ""), F.col("value"), F.array_join(closed, ""))
    placed = leaves.withColumns(beside).withColumns({"__opens_at": parting("__before"), "__closes_at": parting("__after")})
    return joined_in_order(placed, "doc_id", "__at", text)


def with_empty_documents(rebuilt: DataFrame, parsed: DataFrame) -> DataFrame:
    """``rebuilt`` with ``{}`` for each parsed document that has no leaves."""
    return rebuilt.unionByName(parsed.select("doc_id").join(rebuilt, "doc_id", "left_anti").withColumn("doc", F.lit("{}")))


def merge_key_runs(path: Column) -> Column:
    """Join consecutive object-key segments with ``.``, keeping array
    positions as their own segments: ``a.b[0].c.d`` becomes ``["a.b", 0, "c.d"]``."""
    empty = F.array().cast(f"array<{SEGMENT}>")

    def step(acc: Column, s: Column) -> Column:
        last = F.element_at(acc, -1)
        joined = F.struct(F.concat(last["key"], F.lit("."), s["key"]).alias("key"), F.lit(None).cast("int").alias("pos"))
        merge = s["key"].isNotNull() & (F.size(acc) > 0) & last["key"].isNotNull()
        return F.when(merge, F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(joined))).otherwise(F.concat(acc, F.array(s)))

    return F.aggregate(path, empty, step)


def scope_of(path: Column) -> Column:
    """The segments up to and including the last array position (empty when none)."""
    positions = F.transform(path, lambda s, i: F.when(s["pos"].isNotNull(), i + 1).otherwise(0))
    last = F.array_max(positions)
    return F.when(F.coalesce(last, F.lit(0)) == 0, F.array().cast(f"array<{SEGMENT}>")).otherwise(F.slice(path, 1, last))


def scopes_above(path: Column, itself: bool) -> Column:
    """The document and every array element that ``path`` lies in; ``itself``
    adds the path if it is an element."""
    cuts = F.filter(
        F.sequence(F.lit(0), F.size(path) - (0 if itself else 1)),
        lambda i: (i == 0) | F.get(path, i - 1)["pos"].isNotNull(),
    )
    return F.when((F.size(path) > 0) | F.lit(itself), F.transform(cuts, lambda i: F.slice(path, F.lit(1), i)))


def flatten_keep_arrays(parsed: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """Each document with nested object members flattened to dotted keys,
    arrays kept, and objects inside arrays flattened by the same rule; empty
    objects vanish. Returns ``(doc_id, flat)`` with ``flat`` JSON text.

    The result equals rebuilding the document from its leaves after merging
    runs of object keys into one dotted key, so it reuses :func:`assemble`.
    An empty-object member is dropped; when nothing else is left in its
    object, that object renders as ``{}``.
    """
    checkpoint_dir(parsed.sparkSession)
    # The leaves feed three branches below; checkpointing them runs the walk once.
    leaves = all_leaves(parsed, max_depth).withColumn("path", merge_key_runs(F.col("path"))).checkpoint(eager=True)
    empty_member = (F.col("value") == "{}") & F.element_at("path", -1)["key"].isNotNull()
    kept = leaves.where(~empty_member)
    emptied = leaves.where(empty_member).select("doc_id", scope_of(F.col("path")).alias("path")).distinct()
    # An object stays visible through whatever is left at any depth below it.
    filled = kept.select("doc_id", F.explode(scopes_above(F.col("path"), True)).alias("path")).unionByName(
        emptied.select("doc_id", F.explode(scopes_above(F.col("path"), False)).alias("path"))
    )
    markers = emptied.join(filled.distinct(), ["doc_id", "path"], "left_anti").withColumn("value", F.lit("{}"))
    rebuilt = assemble(kept.unionByName(markers))
    return with_empty_documents(rebuilt, parsed).select("doc_id", F.col("doc").alias("flat"))


def dotted_key(path: Column) -> Column:
    """Member names and array positions joined by dots: ``a.b.0.c``."""
    return F.array_join(F.transform(path, lambda s: F.coalesce(s["key"], s["pos"].cast("string"))), ".")


def has_dotted_name(path: Column) -> Column:
    """Whether a member name on ``path`` has a dot, so that :func:`dotted_key` is ambiguous."""
    return F.exists(path, lambda s: F.coalesce(s["key"].contains("."), F.lit(False)))


def _without_exponent(number: Column) -> Column:
    """The text of a number with its point moved by its exponent, all digits kept."""
    part = lambda i: F.regexp_extract(number, r"^(-?)([0-9]+)[.]?([0-9]*)[eE]([-+]?[0-9]+)$", i)
    digits = F.concat(part(2), part(3))
    point = F.length(part(2)) + part(4).try_cast("int")
    moved = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= F.length(digits), F.rpad(digits, point, "0"))
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits))))
    )
    return F.concat(part(1), F.regexp_replace(moved, r"^0+(?=[0-9])", ""))


def plain_number(value: Column) -> Column:
    """JSON text with a number written out, without trailing zeros after the
    point, so that equal numbers have equal texts; other values as they are."""
    whole = F.when(value.rlike("^-?[0-9.]+[eE]"), _without_exponent(value)).otherwise(value)
    return F.when(value.rlike("^-?[0-9]"), F.regexp_replace(whole, r"[.]0+$|([.][0-9]*[1-9])0+$", "$1")).otherwise(value)


def leaf_text(value: Column) -> Column:
    """The text of a leaf: a string without quotes and escapes, null for JSON null."""
    return F.when(value.startswith('"'), F.get_json_object(F.concat(F.lit("["), value, F.lit("]")), "$[0]")).when(value != "null", value)


def document_updates(leaves: DataFrame, versions: DataFrame) -> DataFrame:
    """``set_fields`` and ``unset_fields`` that turn each version's previous
    document into it.

    ``versions`` has ``doc_id`` and ``previous_id``, null for a first version;
    ``leaves`` has ``doc_id``, ``key`` and ``value`` as JSON text. All leaves of a
    first version are set; an unchanged document has empty collections.
    """
    own = leaves.select("doc_id", "key", F.col("value").alias("now"), F.lit(None).cast("string").alias("before"))
    last = leaves.withColumnRenamed("doc_id", "previous_id").join(versions.where("previous_id is not null"), "previous_id")
    last = last.select("doc_id", "key", F.lit(None).cast("string").alias("now"), F.col("value").alias("before"))
    # Laid out by document, both groupings need no further shuffle.
    both = own.unionByName(last).repartition("doc_id").groupBy("doc_id", "key").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    changed = F.col("now").isNotNull() & ~F.col("now").eqNullSafe(F.col("before"))
    changes = both.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.when(changed, F.struct("key", leaf_text(F.col("now")))))).alias("set_fields"),
        F.array_sort(F.collect_list(F.when(F.col("now").isNull(), F.col("key")))).alias("unset_fields"),
    )
    empty = F.create_map().cast("map<string,string>"), F.array().cast("array<string>")
    return versions.join(changes, "doc_id", "left").select(
        *versions.columns, F.coalesce("set_fields", empty[0]).alias("set_fields"), F.coalesce("unset_fields", empty[1]).alias("unset_fields")
    )
