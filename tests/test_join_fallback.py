"""Reports give the same answer whether Spark broadcasts the lender panel or shuffles it."""

import pytest

from conftest import data_dir
from lendscope.operators import joins
from lendscope.plans import lenders, prepare
from lendscope.sources import tables

THRESHOLDS = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]


def rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("scale, report", [
    ("odd", joins.enrich_with_lenders),
    ("odd", lenders.top_lenders_by_year_df),
    ("odd", lenders.unmatched_loans_df),
    ("sf0.001", prepare.enriched_with_classes),
])
def test_same_answer_without_broadcast(spark, scale, report):
    def result():
        return report(tables.loans(spark, data_dir(scale)), tables.institutions(spark, data_dir(scale)))

    expected = rows(result())
    before = {k: spark.conf.get(k, None) for k in THRESHOLDS}
    try:
        for k in THRESHOLDS:
            spark.conf.set(k, "-1")
        shuffled = result()
        assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
        assert rows(shuffled) == expected
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_panel_is_broadcast_below_the_threshold(spark):
    joined = prepare.enrich_loans(spark, data_dir("odd"))
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
