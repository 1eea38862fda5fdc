"""Daily distinct-count metrics over change-log rows.

Two outputs per metric: a total per business date and a count per
``(business date, organisation)``. An id seen under two organisations counts
once in the total, so the total is not the sum of the organisation rows.

Plan: the rows are first reduced to distinct ``(date, org, *ids)``. That one
shuffle is keyed by the ids too, so a hot organisation spreads over as many
tasks as it has ids; both outputs then aggregate the reduced rows, and Spark
reuses the shared exchange instead of reading and parsing the log twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRIC_COLUMNS = (
    "business_date",
    "business_type",
    "org_code",
    "target_type",
    "target_name",
    "target_value",
)


def _shape(df: DataFrame, business_type: str, target_name: str, with_org: bool) -> DataFrame:
    return df.select(
        F.col("business_date"),
        F.lit(business_type).alias("business_type"),
        (F.col("org_code") if with_org else F.lit(None).cast("string")).alias("org_code"),
        F.lit("count").alias("target_type"),
        F.lit(target_name).alias("target_name"),
        F.col("target_value").cast("long").alias("target_value"),
    )


def daily_distinct_metrics(
    rows: DataFrame,
    id_cols: Sequence[str],
    business_type: str,
    total_name: str,
    org_name: str,
    total_ids_include_org: bool = False,
    count_nulls: bool = False,
) -> DataFrame:
    """Exact distinct counts of ``id_cols`` per date and per (date, org_code).

    ``rows`` has ``business_date`` and ``org_code``. Null ids aren't counted, and a
    group with no others shows 0; with ``count_nulls`` null is an id like any
    other. With ``total_ids_include_org`` the identity in the total is ``(org_code, *ids)``.
    """
    ids = list(id_cols)
    counted = F.count(F.lit(1)) if count_nulls else F.count(F.when(reduce(and_, [F.col(c).isNotNull() for c in ids]), 1))
    reduced = rows.select("business_date", "org_code", *ids).distinct()
    per_org = reduced.groupBy("business_date", "org_code").agg(counted.alias("target_value"))
    if total_ids_include_org:
        total = reduced.groupBy("business_date").agg(counted.alias("target_value"))
    else:
        # The total counts the (date, id) groups of ``reduced`` that hold at
        # least one organisation row with an id to count. Reading the per-group
        # count keeps this aggregate on top of ``reduced``; a plain distinct
        # would be folded by the optimizer into a second read and parse of
        # the input, while this way both outputs reuse one exchange.
        total = (
            reduced.groupBy("business_date", *ids)
            .agg(counted.alias("__orgs"))
            .groupBy("business_date")
            .agg(F.sum(F.when(F.col("__orgs") > 0, 1).otherwise(0)).alias("target_value"))
        )
    return _shape(total, business_type, total_name, False).unionByName(
        _shape(per_org, business_type, org_name, True)
    )


def approx_distinct(col: str, lg_k: int = 14):
    """Estimated distinct count of ``col`` from an HLL sketch with ``2**lg_k``
    buckets: fixed memory per group whatever the number of values (about
    ``2**lg_k / 2`` bytes), exact while the group is small, and a relative
    standard error near ``0.8 / sqrt(2**lg_k)`` beyond. Sketches are partial
    aggregates, merged after the shuffle."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)), F.lit(0))


def daily_distinct_metrics_approx(
    rows: DataFrame,
    id_col: str,
    business_type: str,
    total_name: str,
    org_name: str,
    lg_k: int = 14,
) -> DataFrame:
    """Sketch estimates of distinct ``id_col`` per date and per (date, org),
    with a fixed-size sketch per group."""
    total = rows.groupBy("business_date").agg(approx_distinct(id_col, lg_k).alias("target_value"))
    per_org = rows.groupBy("business_date", "org_code").agg(approx_distinct(id_col, lg_k).alias("target_value"))
    return _shape(total, business_type, total_name, False).unionByName(
        _shape(per_org, business_type, org_name, True)
    )


def count_by_period(rows: DataFrame, period_col: str, out_name: str = "row_count") -> DataFrame:
    """Plain row count per period value."""
    return rows.groupBy(period_col).agg(F.count(F.lit(1)).alias(out_name))


def latest_per_key(df: DataFrame, keys: Sequence[str], seq: str, cols: Sequence[str]) -> DataFrame:
    """The ``cols`` of the row with the largest ``seq`` per key: the rows an
    update-else-insert sink ends up holding. ``max`` of a struct aggregates
    partially before the shuffle, so a hot key sends one row per task."""
    latest = df.groupBy(*keys).agg(F.max(F.struct(F.col(seq), *[F.col(c) for c in cols])).alias("__last"))
    return latest.select(*keys, *[F.col(f"__last.{c}").alias(c) for c in cols])
