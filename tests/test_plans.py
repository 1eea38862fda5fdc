"""Plan shape of every batch job, and independence from partition counts."""

import os
import re

import pytest

from tidemark.__main__ import jobs
from tests.compare import rows_of_spark

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
# An unpartitioned window is allowed only over the bucket-prefix table of a
# global scan, which holds one row per order range.
UNPARTITIONED_WINDOW = re.compile(r"windowspecdefinition\((?P<spec>[^)]*)")

JOBS = jobs()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_cross_join_python_or_global_window(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition(" in line:
            spec = UNPARTITIONED_WINDOW.search(line).group("spec")
            starts_with_order = bool(re.match(r"\s*\w+#\d+L? (ASC|DESC)", spec))
            if starts_with_order:
                assert spec.lstrip().startswith("__bucket"), f"{name} has an unpartitioned window: {line.strip()[:200]}"


SCALE_SENSITIVE = [
    "running_top_user",
    "running_view_count",
    "watermark_audit",
    "visit_running_distinct",
    "city_lookup_latest",
    "gated_readings",
    "smoke_heat_alerts",
    "sustained_rise_alerts",
    "url_window_late_tiers",
    "prescription_daily_metrics",
    "click_browse_interval_join",
]


@pytest.mark.parametrize("name", SCALE_SENSITIVE)
def test_result_does_not_depend_on_partition_count(spark, sf01, name):
    results = []
    for partitions in ("1", "37"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(rows_of_spark(JOBS[name](spark, sf01)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
