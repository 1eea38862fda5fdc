"""Sharding along a Hilbert curve, so that files can be skipped by several columns.

Each column is cut into ranges that hold about as many rows. The ranges of a row
are a cell of a grid, and the Hilbert curve passes through all cells in steps to a
neighbour. Rows sorted along it and cut into runs give shards that are narrow in
every column at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.scratch import Scratch

#: Ranges of a column, as a power of two.
BITS = 4


def _gray_place(code: int) -> int:
    """Where ``code`` stands in the reflected Gray code."""
    place = 0
    while code:
        place, code = place ^ code, code >> 1
    return place


def curve_moves(dimensions: int) -> list[int]:
    """How the curve runs through a cube of ``2 ** dimensions`` cells, for each way
    to enter and leave it.

    A way is the corner where the curve enters and the axis along which it leaves:
    number ``corner * dimensions + axis``. The entry for way ``w`` and cell ``c`` is
    at ``w * 2 ** dimensions + c``. Its low ``dimensions`` bits are the cell's place
    on the curve, the others the way through that cell's own smaller cells.
    """
    size = 1 << dimensions

    def turned(bits: int, by: int) -> int:
        by %= dimensions
        return (bits << by | bits >> (dimensions - by)) & (size - 1)

    moves = []
    for way in range(size * dimensions):
        corner, axis = divmod(way, dimensions)
        for cell in range(size):
            place = _gray_place(turned(cell ^ corner, -axis - 1))
            # The last cell that the Gray code has before this one on an even place.
            even = (place - 1) // 2 * 2 if place else 0
            enter = even ^ even >> 1
            last = place if place % 2 else max(place - 1, 0)
            leave = (~last & last + 1).bit_length() - 1
            after = (corner ^ turned(enter, axis + 1)) * dimensions + (axis + leave + 1) % dimensions
            moves.append(after << dimensions | place)
    return moves


def curve_index(cells: Sequence[Column], bits: int = BITS) -> Column:
    """The place on the Hilbert curve of the cell with these coordinates, each from
    0 to ``2 ** bits - 1``."""
    n = len(cells)
    moves = F.lit(curve_moves(n))

    def deeper(at: Column, level: Column) -> Column:
        cell = sum((F.call_function("shiftright", c, level).bitwiseAND(F.lit(1)) * (1 << k) for k, c in enumerate(cells)), F.lit(0))
        move = F.get(moves, (at["way"] * (1 << n) + cell).cast("int"))
        return F.struct((at["place"] * (1 << n) + move % (1 << n)).alias("place"), F.shiftright(move, n).alias("way"))

    start = F.struct(F.lit(0).cast("long").alias("place"), F.lit(0).alias("way"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1)), start, deeper)["place"]


def in_order(rows: DataFrame, order: Sequence[str], weight: Column, scratch: Scratch) -> DataFrame:
    """``rows`` with the number of rows before each one in ``order``, ``__place``,
    and the sum of their weights, ``__before``.

    The rows are dealt out in ranges of the order. Each range is summed on its own
    and starts from the totals of those before it.
    """
    weighed = rows.withColumn("__weight", weight.cast("long"))
    parts = scratch.write(weighed.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()), "ranges")
    totals = parts.groupBy("__part").agg(F.count("*").alias("rows"), F.sum("__weight").alias("weight"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    first = totals.select("__part", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"__first_{c}") for c in ("rows", "weight")))
    inside = Window.partitionBy("__part").orderBy(*order)
    upto = F.sum("__weight").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = parts.withColumns({"__place": F.row_number().over(inside) - 1, "__before": upto - F.col("__weight")}).join(first, "__part")
    moved = {"__place": F.col("__place") + F.col("__first_rows"), "__before": F.col("__before") + F.col("__first_weight")}
    return counted.withColumns(moved).select(*rows.columns, "__weight", *moved)


def grid_cell(rows: DataFrame, column: str, bits: int, scratch: Scratch) -> Column:
    """Which of ``2 ** bits`` ranges a value of ``column`` is in; null is in the
    first. A value that many rows share fills several ranges and is in one of them."""
    values = rows.where(F.col(column).isNotNull()).groupBy(column).count()
    placed = in_order(values, [column], F.col("count"), scratch)
    total = values.agg(F.sum("count")).first()[0] or 1
    cell = F.floor(F.col("__before") * (1 << bits) / total).cast("int")
    starts = placed.groupBy(cell.alias("cell")).agg(F.min(column).alias("value")).collect()
    reached = [F.when(F.col(column) >= F.lit(r["value"]), r["cell"]).otherwise(0) for r in starts]
    return F.greatest(F.lit(0), F.lit(0), *reached)


def shard(rows: DataFrame, by: Sequence[str], shards: int, key: str = "doc_id", weight: Column | None = None, bits: int = BITS) -> DataFrame:
    """``rows`` with the ``shard`` each is in, from 0, and its ``slot`` there, from 0.

    Shards are runs along the Hilbert curve through the grid of the columns ``by``.
    They have equally many rows, give or take one. With a ``weight``, a whole number,
    they have equal sums of it instead, give or take the heaviest row. Rows of one
    cell are in a fixed random order of ``key``, so a value that many rows share is
    spread over as many shards as it fills; only rows equal in ``key`` may change
    places between runs. Nulls sort first. Empty tables give empty ones.
    """
    with Scratch(rows.sparkSession) as scratch:
        stored = scratch.write(rows, "rows")
        place = curve_index([grid_cell(stored, c, bits, scratch) for c in by], bits)
        keyed = stored.withColumns({"__curve": place, "__mixed": F.xxhash64(key)})
        ordered = in_order(keyed, ["__curve", "__mixed", key], F.lit(1) if weight is None else weight, scratch)
        ordered = scratch.write(ordered, "ordered")
        total = ordered.agg(F.sum("__weight")).first()[0] or 1
        cut = F.expr(f"least(__before * {shards} div {total}, {shards - 1})").cast("int")
        runs = ordered.withColumn("shard", cut)
        first = runs.groupBy("shard").agg(F.min("__place").alias("__start"))
        return scratch.keep(runs.join(F.broadcast(first), "shard").select(*rows.columns, "shard", (F.col("__place") - F.col("__start")).alias("slot")))


def write_shards(docs: DataFrame, folder: str, by: Sequence[str], shards: int, **options: object) -> None:
    """Write whole rows of ``docs`` to ``folder``, a subfolder ``shard=N`` each, in
    the order of their slots. Large shards have several files."""
    placed = shard(docs, by, shards, **options)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").drop("slot").write.partitionBy("shard").parquet(folder)
