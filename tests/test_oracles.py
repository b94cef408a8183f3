"""Every job with reference SQL returns the SQL's rows (DuckDB over the same tables)."""

import pytest

from compare import assert_same_rows, duckdb_rows
from wearlake.plans import jobs
from wearlake.plans.oracles import oracle_queries
from wearlake.streaming import jobs as stream_jobs

ORACLES = oracle_queries()


def job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, name):
    data_dir = request.getfixturevalue(scale)
    actual = job(name)(spark, data_dir).collect()
    expected = duckdb_rows(data_dir, ORACLES[name])
    assert_same_rows(actual, expected, name)
