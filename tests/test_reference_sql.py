"""Every job that has reference SQL returns what the SQL returns, on small and on dirty tables."""

import pytest

from compare import assert_same, duckdb_result
from conftest import data_dir
from lendscope.catalog import JOBS
from lendscope.plans import sql

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sql.names())
def test_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    assert_same(JOBS[name](spark, base), duckdb_result(base, sql.load(name)))
