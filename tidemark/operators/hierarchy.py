"""Trees from name-parent edges and from field paths, and their nested JSON.

Reachability runs as a recursive CTE: each step attaches one more level of
children to every reached node at once, so the work is spread by edge, not
by tree. Rendering sorts each tree's nodes once and writes the brackets between
neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.documents import joined_in_order, json_string
from tidemark.session import checkpoint_dir

DEFAULT_MAX_DEPTH = 64


def build_hierarchy(
    edges: DataFrame, name: str = "name", parent: str = "parent", max_depth: int = DEFAULT_MAX_DEPTH, rank: Column | None = None
) -> DataFrame:
    """Every path of names reachable from a root (a name with a null parent),
    with ``node``, ``root`` and ``depth`` (0 for a root). An edge ``(c, p)``
    attaches ``c`` under every reached node named ``p``. Orphans and cycles
    not reachable from a root give nothing; a path deeper than ``max_depth``
    edges fails the job with an error naming the limit.

    With a ``rank``, ``ranks`` has the lowest rank of each edge on the path, with
    the name behind it."""
    spark = edges.sparkSession
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    named = edges.select(F.col(name).alias("name"), F.col(parent).alias("parent"), (F.lit(0) if rank is None else rank).alias("rank"))
    clean = named.where(F.col("name").isNotNull()).groupBy("name", "parent").agg(F.min("rank").alias("rank"))
    found = spark.sql(
        f"""
        WITH RECURSIVE h(path, ranks, node, root, depth) MAX RECURSION LEVEL {max_depth + 2} AS (
          SELECT array(name), array(struct(rank, name)), name, name, 0 FROM {{e}} WHERE parent IS NULL
          UNION ALL
          SELECT concat(h.path, array(e.name)), concat(h.ranks, array(struct(e.rank, e.name))), e.name, h.root, h.depth + 1
          FROM h JOIN {{e}} e ON e.parent = h.node
          WHERE h.depth <= {max_depth}
        )
        SELECT path, ranks, node, root,
               CASE WHEN depth > {max_depth}
                    THEN raise_error(concat('hierarchy deeper than max_depth {max_depth}: ',
                                            array_join(slice(path, 1, 5), ' > '), ' > ...'))
                    ELSE depth END AS depth
        FROM h
        """,
        e=clean,
    )
    return found.drop("ranks") if rank is None else found


def build_forest(edges: DataFrame, name: str = "name", parent: str = "parent", max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """:func:`build_hierarchy` for deep trees in which each name has one parent.

    Every node knows the path up to some ancestor, at first just itself. Each round
    adds that ancestor's own path in front, which doubles its length, so that the number of
    rounds grows with the logarithm of the depth. A name with several parents fails the
    job, as does a path deeper than ``max_depth`` edges.
    """
    checkpoint_dir(edges.sparkSession)
    named = edges.select(F.col(name).alias("node"), F.col(parent).alias("up")).where("node IS NOT NULL").distinct()
    single = F.when(F.count("*") > 1, F.raise_error(F.concat(F.lit("more than one parent: "), "node")).cast("string")).otherwise(F.max("up"))
    state = named.groupBy("node").agg(single.alias("up")).select("node", "up", F.array("node").alias("path"), F.lit(1).cast("long").alias("size"))
    state = state.checkpoint(eager=True)
    nodes, reach, below_root = state.count(), 1, F.col("up").isNotNull()
    # A path with more nodes than there are runs in a circle.
    while reach <= nodes and not state.where(below_root).isEmpty():
        above = state.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("front"), F.col("size").alias("more"))
        size = F.col("size") + F.col("more")
        # Paths beyond the limit are only counted.
        path = F.when(size <= max_depth + 1, F.concat("front", "path")).otherwise(F.array().cast("array<string>"))
        longer = state.where(below_root).join(above, "up").select("node", F.col("next").alias("up"), path.alias("path"), size.alias("size"))
        state = state.where(~below_root).unionByName(longer).checkpoint(eager=True)
        reach *= 2
    too_deep = F.raise_error(F.concat(F.lit(f"hierarchy deeper than max_depth {max_depth}: ... > "), "node")).cast("int")
    depth = F.when(F.col("size") > max_depth + 1, too_deep).otherwise((F.col("size") - 1).cast("int"))
    return state.where(~below_root).select("path", "node", F.get("path", F.lit(0)).alias("root"), depth.alias("depth"))


def path_nodes(key_lists: DataFrame, keys_col: str = "keys") -> DataFrame:
    """Distinct tree nodes of all non-empty prefixes of the key lists:
    ``(node_path, name, parent_path)``, the parent null for a top-level node."""
    prefixes = F.transform(F.sequence(F.lit(1), F.size(keys_col)), lambda i: F.slice(F.col(keys_col), 1, i))
    nodes = key_lists.where(F.size(keys_col) > 0).select(F.explode(prefixes).alias("node_path")).distinct()
    return nodes.select(
        "node_path",
        F.element_at("node_path", -1).alias("name"),
        F.when(F.size("node_path") > 1, F.slice("node_path", 1, F.size("node_path") - 1)).alias("parent_path"),
    )


def render_nested(nodes: DataFrame) -> DataFrame:
    """Render ``(root, ranks, name)`` nodes as nested ``{"name": ..., "children":
    [...]}`` JSON: ``(root, doc)``, one row per root.

    ``ranks`` has a sortable value for the node and each one above it. In this order
    children follow their parent, so each node can tell from the depth of its
    neighbours which brackets close between them. The nodes of a tree are shuffled
    once, however deep it is.
    """
    order = Window.partitionBy("root").orderBy("ranks")
    depth = F.size("ranks")
    before, after = F.lag(depth, 1, 0).over(order), F.lead(depth, 1, 1).over(order)
    placed = nodes.select("root", "name", F.row_number().over(order).alias("at"), (before >= depth).alias("sibling"), (depth - after + 1).alias("closed"))
    comma = F.when(F.col("sibling"), ",").otherwise("")
    text = F.concat(comma, F.lit('{"name":'), json_string(F.col("name")), F.lit(',"children":['), F.repeat(F.lit("]}"), F.col("closed")))
    return joined_in_order(placed, "root", "at", text)
