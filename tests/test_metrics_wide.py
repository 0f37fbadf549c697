"""The year-by-group cross-tab holds exactly the cells of the long metrics report."""

from conftest import data_dir
from fixtures import market_loans
from lendscope.plans import metrics
from lendscope.sources import tables


def check_wide_against_long(loans, column, top):
    long = {(r.as_of_year, r[column]): r for r in metrics.market_metrics_df(loans, column, top).collect()}
    groups = [r[column] for r in metrics.top_groups_df(loans, column, top).orderBy("group_rank").collect()]
    wide = metrics.metrics_wide_df(loans, column, top)
    expected_cols = ["as_of_year"] + [f"{g}_{m}" for g in groups
                                      for m in ("volume_000", "amount_000", "volume_share", "amount_share")]
    assert wide.columns == expected_cols
    rows = wide.collect()
    assert sorted(r.as_of_year for r in rows) == sorted({y for y, _ in long})
    for r in rows:
        for g in groups:
            cell = long.get((r.as_of_year, g))
            for m in ("volume_000", "amount_000", "volume_share", "amount_share"):
                assert r[f"{g}_{m}"] == (None if cell is None else cell[m])


def test_metrics_wide_on_fixture(spark):
    check_wide_against_long(market_loans(spark), "county_name", 2)


def test_metrics_wide_on_dirty_tables(spark):
    check_wide_against_long(tables.loans(spark, data_dir("odd")), "county_name", 10)
