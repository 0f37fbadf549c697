"""Physical-plan checks: no Python in the hot path, pruned and filtered scans, pre-aggregated joins."""

import pytest

from conftest import data_dir
from lendscope.catalog import JOBS

BATCH_REPORTS = [
    "state_volume_share", "state_amount_share", "top_lenders_by_year", "top_lenders_by_purpose",
    "metrics_by_county", "lender_share_by_state_year", "decile_mix_by_state", "iqr_outliers",
    "mad_repair", "apply_resubmissions", "filing_summary", "approx_distinct_lenders_by_state",
    "recheck_quality_after_append", "null_counts", "clean_loan_measures",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_udf(spark, name):
    text = plan_text(JOBS[name](spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_conforming_filter_reaches_the_scan(spark):
    text = plan_text(JOBS["state_volume_share"](spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(conventional_conforming_flag), EqualTo(conventional_conforming_flag,Y)" in text


def test_state_volume_reads_only_three_columns(spark):
    text = plan_text(JOBS["state_volume_share"](spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<as_of_year:int,state:string,conventional_conforming_flag:string>" in text


def test_lender_reports_join_counts_not_rows(spark):
    df = JOBS["top_lenders_by_year"](spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    # The panel join sits above a partial aggregate of the loan rows.
    join_at = text.find("Join Inner")
    assert join_at >= 0 and "Aggregate" in text[join_at:]
