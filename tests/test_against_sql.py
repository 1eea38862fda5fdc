"""Every job that has DuckDB expected-result SQL, compared with it on the sf0.01
tables and on the small tables with nulls, repeats and repeated keys."""

import importlib
import os

import pytest

from tests.compare import assert_same, duckdb_over

MODULES = ["changelog", "stream", "line", "join", "window", "sink", "document", "supervision"]


def _cases():
    for m in MODULES:
        jobs = importlib.import_module(f"tidemark.plans.{m}_jobs")
        sql = importlib.import_module(f"tidemark.plans.{m}_sql")
        for const in sorted(n for n in dir(sql) if n.endswith("_SQL")):
            name = const[: -len("_SQL")].lower()
            yield pytest.param(getattr(jobs, name), getattr(sql, const), id=name)


CASES = list(_cases())


@pytest.fixture(scope="module")
def sql_sf01(sf01):
    return duckdb_over(sf01)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def sql_odd(odd_dir):
    return duckdb_over(odd_dir)


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql_sf01(spark, sf01, sql_sf01, job, sql):
    assert_same(job(spark, sf01), sql_sf01, sql)


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql_odd_rows(spark, odd_dir, sql_odd, job, sql):
    assert_same(job(spark, odd_dir), sql_odd, sql)
