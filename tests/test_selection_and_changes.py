"""Positions in a state argument, and resubmissions that change other columns than the amount."""

from lendscope.plans.filings import resubmission_changes_df
from lendscope.plans.metrics import metrics_wide_df
from lendscope.sources.export import state_selection


def test_position_counts_repeats(spark):
    loans = spark.createDataFrame([("CA",), ("TX",)], "state string")
    found = state_selection(spark, loans, "ca, CA,zz,tx").collect()
    assert {row.state: row.position for row in found} == {"CA": 1, "TX": 4}


def test_changed_state_is_a_change(spark):
    # Made-up filing: the second submission moves one loan to another state and fills a null amount with -1.
    batches = spark.createDataFrame(
        [(1, 2012, "a", 1, 1), (2, 2012, "a", 1, 2)],
        "batch_id long, as_of_year int, respondent_id string, agency_code int, submission_no int")
    loans = spark.createDataFrame(
        [(batch, None, 2012, "a", 1, number, state, amount) for batch, number, state, amount in
         [(1, 1, "VA", 5), (1, 2, "VA", None), (1, 3, "VA", 7), (2, 1, "MD", 5), (2, 2, "VA", -1), (2, 3, "VA", 7)]],
        "batch_id long, received_at timestamp, as_of_year int, respondent_id string, agency_code int, "
        "sequence_number long, state string, loan_amount_000 long")
    assert resubmission_changes_df(loans, batches).first().keys_changed == 2


def test_cross_tab_has_both_shares(spark):
    loans = spark.createDataFrame([(2012, "x", 1, "Y"), (2012, "y", 3, "Y")],
                                  "as_of_year int, county_name string, loan_amount_000 long, "
                                  "conventional_conforming_flag string")
    row = metrics_wide_df(loans, "county_name").first()
    assert (row["x_amount_share"], row["x_volume_share"]) == (25.0, 50.0)
