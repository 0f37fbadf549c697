"""Properties that hold on any input: share totals, join cardinality, layout independence."""

from pyspark.sql import functions as F

from conftest import data_dir
from lendscope.operators.joins import enrich_with_lenders
from lendscope.plans import lenders, market
from lendscope.sources import tables
from lendscope.sources.schema import FILING_KEY, INSTITUTIONS, LOAN_RECORDS


def test_state_shares_sum_to_100_within_rounding(spark):
    loans = tables.loans(spark, data_dir("odd"))
    out = market.state_volume_share_df(loans)
    for r in out.groupBy("as_of_year").agg(F.sum("percent").alias("s"), F.count("*").alias("n")).collect():
        assert abs(r.s - 100) <= 0.005 * r.n + 1e-9


def test_enrichment_keeps_row_count_with_unique_panel_keys(spark):
    loans = tables.loans(spark, data_dir("odd"))
    panel = tables.institutions(spark, data_dir("odd")).dropDuplicates(FILING_KEY)
    assert enrich_with_lenders(loans, panel).count() == loans.count()


def test_null_keys_match_null_keys(spark):
    # Made-up rows: one loan and one panel row whose respondent id is missing.
    loan = {n: None for n in LOAN_RECORDS.fieldNames()}
    loan.update(as_of_year=2013, agency_code=1, sequence_number=1, batch_id=1)
    loans = spark.createDataFrame([tuple(loan[n] for n in LOAN_RECORDS.fieldNames())], LOAN_RECORDS)
    panel = spark.createDataFrame([(2013, None, 1, "Nameless Bank", None, None, None, None, None)],
                                  INSTITUTIONS)
    assert [r.respondent_name_ts for r in enrich_with_lenders(loans, panel).collect()] == ["Nameless Bank"]


def test_reports_do_not_depend_on_partitioning(spark):
    loans = tables.loans(spark, data_dir("odd"))
    panel = tables.institutions(spark, data_dir("odd"))
    spread = loans.repartition(7, "state")
    for fn in (lambda l: market.state_amount_share_df(l),
               lambda l: lenders.top_lenders_by_purpose_df(l, panel),
               lambda l: market.purpose_running_total_df(l)):
        a = sorted(map(tuple, fn(loans).collect()), key=str)
        b = sorted(map(tuple, fn(spread).collect()), key=str)
        assert a == b
