"""Each query that has reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from tenantlens import jobs
from tenantlens.plans.reference_sql import reference_sql, reference_sql_texts
from tenantlens.streaming import jobs as streams
from tests.compare import assert_same, duckdb_rows, spark_rows

NAMES = sorted(reference_sql_texts())


def job(name):
    return getattr(jobs, name, None) or getattr(streams, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, sf001, name):
    result = job(name)(spark, sf001)
    assert_same(spark_rows(result), duckdb_rows(sf001, reference_sql(name)))
