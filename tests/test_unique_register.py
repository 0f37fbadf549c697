"""Each loan once, contradictory lines aside, and the reports built on that register."""

import datetime as dt
import tempfile

import pytest

from fixtures import batches_table, loan, loans_table, market_loans, market_panel
from lendscope.operators.unique_register import read_contradictions, write_unique_register
from lendscope.plans import filings, publishing
from lendscope.sources.publication import publish, published


def day(year, month, number=1):
    return dt.datetime(year, month, number, tzinfo=dt.timezone.utc)


def test_equal_rows_count_once_and_contradictions_go_aside(spark):
    rows = [loan(2012, "A", 1, state="VA"), loan(2012, "A", 1, state="VA"),   # sent twice
            loan(2012, "A", 2, state="VA"), loan(2012, "A", 2, state=None),   # contradict each other
            loan(2012, "A", 2, state=None), loan(2012, "A", 3, state="MD"), loan(2013, "A", 1, state="VA")]
    folder = f"{tempfile.mkdtemp(dir='/tmp')}/register"
    kept = write_unique_register(loans_table(spark, rows), folder)
    assert sorted((r.as_of_year, r.sequence_number, r.state) for r in kept.collect()) == [
        (2012, 1, "VA"), (2012, 3, "MD"), (2013, 1, "VA")]
    aside = read_contradictions(spark, folder).collect()
    assert sorted((r.sequence_number, str(r.state)) for r in aside) == [(2, "None"), (2, "VA")]


def test_an_empty_register_stays_empty(spark):
    folder = f"{tempfile.mkdtemp(dir='/tmp')}/register"
    assert write_unique_register(loans_table(spark, []), folder).count() == 0


def test_revision_history_adds_and_replaces_submissions(spark):
    batches = batches_table(spark, [
        (1, 2012, "A", 1, day(2013, 1, 5)), (2, 2012, "A", 1, day(2013, 2, 5)),   # one submission in two files
        (3, 2012, "A", 2, day(2013, 4, 30)),                                      # replaces both
        (4, 2012, "A", 1, day(2013, 5, 2)),                                       # too late to count
        (5, 2012, "B", 2, day(2013, 2, 1)), (6, 2012, "B", 1, day(2013, 2, 1)),   # replaced within its month
        (7, 2013, "A", 1, day(2014, 1, 1))])
    loans = loans_table(spark, [
        *[loan(2012, "A", n, 1, loan_amount_000=10) for n in range(3)], loan(2012, "A", 9, 2, loan_amount_000=None),
        loan(2012, "A", 1, 3, loan_amount_000=7), loan(2012, "A", 2, 3, conventional_conforming_flag="N"),
        loan(2012, "A", 1, 4, loan_amount_000=1000), loan(2012, "B", 1, 5, loan_amount_000=5),
        loan(2012, "B", 1, 6, loan_amount_000=6), loan(2012, "B", 1, 99, loan_amount_000=8)])
    got = filings.market_revision_history_df(loans, batches).collect()
    assert sorted(map(tuple, got), key=str) == [
        (2012, dt.date(2013, 1, 1), 3, 30, None), (2012, dt.date(2013, 2, 1), 5, 35, 2),
        (2012, dt.date(2013, 4, 1), 2, 12, -3), (2012, dt.date(2013, 5, 1), 2, 12, 0),
        (2013, dt.date(2014, 1, 1), 0, 0, None)]


@pytest.fixture(scope="module")
def measures(spark):
    reports = publishing.market_reports(market_loans(spark), market_panel(spark), ["VA"], 1, "county_name")
    root = tempfile.mkdtemp(dir="/tmp")
    publish(spark, root, reports)
    return root, {tuple(row)[:-1]: row.value for name, report in published(spark, root).items()
                  for row in publishing.report_measures(name, report).collect()}


def test_reports_are_cut_to_states_after_shares(measures):
    found = measures[1]
    assert found["state_volume_share", 2012, "VA", None, None, None, "percent"] == 66.67
    assert not [key for key in found if key[0] == "state_volume_share" and key[2] != "VA"]
    assert found["purpose_by_state", 2014, "MD", None, None, None, "purchase"] == 1
    assert found["purpose_by_state", 2014, "MD", None, None, None, "refinance"] is None
    assert found["purpose_by_year", 2014, None, None, "Purchase", None, "total_loan_volume"] == 2


def test_top_and_column_are_the_callers(measures):
    found = measures[1]
    assert {key[3] for key in found if key[0] == "top_lenders_by_year"} == {"Beta"}
    assert {key[5] for key in found if key[0] == "market_metrics"} == {"Fairfax", "Howard", "Loudoun"}
    assert found["market_metrics", 2012, None, None, None, "Howard", "total_loan_amount"] == 300


def test_readers_see_only_complete_runs(spark, measures):
    root = measures[0]
    before = set(published(spark, root))
    # A run that stops midway leaves tables but no list of them.
    spark.range(3).write.parquet(f"{root}/runs/99999999T000000/state_volume_share")
    assert set(published(spark, root)) == before and len(before) == 7
    publish(spark, root, {"only": spark.range(2)})
    assert {name: table.count() for name, table in published(spark, root).items()} == {"only": 2}
