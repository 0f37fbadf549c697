"""Reports on the small market fixture, with hand-computed expected values."""

from pyspark.sql import functions as F

from fixtures import market_loans, market_panel
from lendscope.operators.duplicates import duplicate_keys
from lendscope.operators.joins import enrich_with_lenders
from lendscope.plans import lenders, market, metrics
from lendscope.sources.schema import LOAN_KEY


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_enrichment_keeps_unmatched_loans(spark):
    enriched = enrich_with_lenders(market_loans(spark), market_panel(spark))
    assert enriched.count() == 11
    assert enriched.where(F.col("respondent_name_ts").isNull()).count() == 1


def test_enrichment_multiplies_on_repeated_panel_keys(spark):
    panel = market_panel(spark)
    doubled = panel.unionByName(panel.where(F.col("respondent_id") == "A"))
    enriched = enrich_with_lenders(market_loans(spark), doubled)
    # Five loans of lender A now match two panel rows each.
    assert enriched.count() == 11 + 5


def test_state_volume_share(spark):
    out = market.state_volume_share_df(market_loans(spark))
    assert rows(out, "as_of_year", "state", "total_confirmed_loans", "percent") == [
        (2012, "MD", 1, 33.33), (2012, "VA", 2, 66.67), (2013, "VA", 3, 100.0),
        (2014, "MD", 1, 33.33), (2014, "VA", 2, 66.67)]


def test_selected_states_keep_whole_year_denominator(spark):
    out = market.state_volume_share_df(market_loans(spark), ["MD"])
    assert rows(out, "as_of_year", "percent") == [(2012, 33.33), (2014, 33.33)]


def test_state_amount_share(spark):
    out = market.state_amount_share_df(market_loans(spark))
    assert rows(out, "as_of_year", "state", "total_loan_amount", "percent") == [
        (2012, "MD", 300, 50.0), (2012, "VA", 300, 50.0), (2013, "VA", 400, 100.0),
        (2014, "MD", 120, 13.04), (2014, "VA", 800, 86.96)]


def test_top_lenders_by_year_takes_rows_not_lenders(spark):
    out = lenders.top_lenders_year_pivot_df(market_loans(spark), market_panel(spark), top=2)
    va = [r for r in rows(out, "state", "lender", "y2012", "y2013", "y2014") if r[0] == "VA"]
    assert va == [("VA", "Beta", None, 2, 2)]


def test_top_lenders_by_purpose(spark):
    out = lenders.top_lenders_purpose_pivot_df(market_loans(spark), market_panel(spark))
    va = [r for r in rows(out, "state", "lender", "purchase", "refinance") if r[0] == "VA"]
    assert va == [("VA", "Alpha", 2, 1), ("VA", "Beta", 1, 3)]


def test_purpose_by_state_nulls_absent_cells(spark):
    out = market.purpose_by_state_df(market_loans(spark)).where("as_of_year = 2014")
    assert rows(out, "state", "purchase", "refinance") == [("MD", 1, None), ("VA", None, 2)]


def test_metrics_by_county_top_two(spark):
    out = metrics.market_metrics_df(market_loans(spark), "county_name", top=2)
    assert rows(out, "as_of_year", "county_name", "volume_share") == [
        (2012, "Fairfax", 100.0), (2013, "Fairfax", 33.33), (2013, "Loudoun", 66.67),
        (2014, "Loudoun", 100.0)]


def test_purpose_by_year_counts_null_state(spark):
    out = market.purpose_by_year_df(market_loans(spark))
    assert rows(out, "as_of_year", "loan_purpose_description", "total_loan_volume") == [
        (2012, "Purchase", 1), (2012, "Refinance", 2), (2013, "Purchase", 2),
        (2013, "Refinance", 1), (2014, "Purchase", 2), (2014, "Refinance", 2)]


def test_duplicate_loan_keys(spark):
    out = duplicate_keys(market_loans(spark), LOAN_KEY)
    assert rows(out, *LOAN_KEY, "row_count") == [(2014, "B", 1, 1, 2)]


def test_lender_running_total_fills_missing_years(spark):
    out = lenders.lender_running_total_df(market_loans(spark), market_panel(spark), top=2)
    va = [r for r in rows(out, "state", "lender", "as_of_year", "loans_count", "stack_offset")
          if r[0] == "VA"]
    assert va == [("VA", "Beta", 2012, 0, 0), ("VA", "Beta", 2013, 2, 0), ("VA", "Beta", 2014, 2, 2)]
