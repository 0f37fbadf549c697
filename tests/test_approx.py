"""Approximate reports stay within their stated rank and relative errors of the exact answers."""

import bisect

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from lendscope.functions.numeric import parse_number
from lendscope.plans import approx
from lendscope.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def loans(spark, request):
    return tables.loans(spark, data_dir(request.param))


def rank_ok(sorted_values, value, target_rank, slack):
    """True when some occurrence of ``value`` has a rank within ``slack`` of ``target_rank``."""
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    if lo == hi:
        return False
    return lo - slack <= target_rank <= hi + slack


def test_approx_deciles(loans):
    values = sorted(r[0] for r in loans.where(F.col("loan_amount_000").isNotNull())
                    .select("loan_amount_000").collect())
    n = len(values)
    edges = [r.edge for r in approx.approx_deciles_df(loans).orderBy("edge_no").collect()]
    assert len(edges) == 11 and edges == sorted(edges)
    assert edges[0] == values[0] and edges[-1] == values[-1]
    for i, e in enumerate(edges):
        assert rank_ok(values, e, i * n / 10, 0.01 * n), (i, e)


def test_approx_quartiles_by_state_year(loans):
    groups = {}
    for r in loans.where("state is not null and loan_amount_000 is not null").select(
            "as_of_year", "state", "loan_amount_000").collect():
        groups.setdefault((r[0], r[1]), []).append(float(r[2]))
    got = approx.approx_quartiles_by_state_year_df(loans).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.as_of_year, r.state)])
        assert r.n == len(vals)
        assert r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert rank_ok(vals, v, q * len(vals), max(1, 0.01 * len(vals))), (r, q)


def test_approx_median_income(loans):
    groups = {}
    for r in loans.select("as_of_year", "state", parse_number("applicant_income_000").alias("v")) \
            .where("state is not null and v is not null").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    got = approx.approx_median_income_by_state_df(loans).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.as_of_year, r.state)])
        assert r.n == len(vals)
        assert rank_ok(vals, r.median_income, len(vals) / 2, max(1, 0.01 * len(vals)))


def test_approx_distinct_lenders(loans):
    exact = {}
    for r in loans.where("conventional_conforming_flag = 'Y' and state is not null").select(
            "as_of_year", "state", "respondent_id", "agency_code").distinct().collect():
        exact[(r[0], r[1])] = exact.get((r[0], r[1]), 0) + 1
    got = {(r.as_of_year, r.state): r.n_respondents
           for r in approx.approx_distinct_lenders_by_state_df(loans).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_distinct_estimate_of_small_and_large_groups(spark):
    # Made-up lenders: one group with 3000 distinct respondents, one with 5.
    rows = [(2012, "AA", f"{i:010d}", 1, "Y") for i in range(3000)] + \
           [(2012, "BB", f"{i:010d}", 1, "Y") for i in range(5)]
    df = spark.createDataFrame(rows, "as_of_year int, state string, respondent_id string, "
                                     "agency_code int, conventional_conforming_flag string")
    got = {r.state: r.n_respondents for r in approx.approx_distinct_lenders_by_state_df(df).collect()}
    assert got["BB"] == 5
    assert abs(got["AA"] - 3000) <= 150
