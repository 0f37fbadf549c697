"""Edge cases of rounding, coercion, loan-size classes, outlier rules and the summary."""

import pytest
from pyspark.sql import functions as F

from fixtures import values_frame
from lendscope.functions.numeric import fill_then_parse, percent
from lendscope.functions.text import is_missing_marker
from lendscope.operators import outliers
from lendscope.operators.deciles import with_loan_size
from lendscope.operators.stats import numeric_summary


def test_percent_rounds_half_to_even(spark):
    got = spark.range(1).select(percent(F.lit(1), F.lit(32)).alias("p")).first().p
    assert got == 3.12


def test_percent_of_zero_total_is_null(spark):
    assert spark.range(1).select(percent(F.lit(0), F.lit(0)).alias("p")).first().p is None


def test_fill_comes_before_parse(spark):
    df = spark.createDataFrame([(None,), ("12",), (" 12 ",), ("NA   ",), ("1,234",), ("1d",),
                                ("NaN",), ("",), ("１２",), ("1e3",), (".5",)], "raw string")
    got = [r.v for r in df.select(fill_then_parse("raw").alias("v")).collect()]
    assert got == [0.0, 12.0, 12.0, None, None, None, None, None, None, 1000.0, 0.5]


def test_missing_markers(spark):
    df = spark.createDataFrame([("NA  ",), ("nA",), ("NaN",), ("n/a",), ("   ",), ("",), (None,),
                                ("NAME",), ("12",)], "raw string")
    got = [r.m for r in df.select(is_missing_marker("raw").alias("m")).collect()]
    assert got == [True, True, True, False, True, True, False, False, False]


def test_deciles_on_one_to_eleven(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 12)] + [(None,)], "loan_amount_000 double")
    got = {r.loan_amount_000: (r.loan_amount_bin, r.loan_amount_size)
           for r in with_loan_size(df).collect()}
    assert got[1.0] == (1, "Small") and got[2.0] == (1, "Small")
    assert got[3.0] == (2, "Very_Low")
    assert got[11.0] == (10, "Very_High")
    assert got[None] == (None, None)
    bins = [got[float(v)][0] for v in range(1, 12)]
    assert bins == sorted(bins)


def test_deciles_fail_on_repeated_edges(spark):
    df = spark.createDataFrame([(5.0,)] * 4, "loan_amount_000 double")
    with pytest.raises(Exception, match="repeated edges"):
        with_loan_size(df).collect()


def flagged(df):
    return sorted(r.value for r in df.collect())


def test_iqr_flags_value_on_the_fence(spark):
    assert flagged(outliers.iqr_outliers(values_frame(spark, [1, 2, 3, 4, 7, None]), "value")) == [7.0]


def test_iqr_with_zero_spread_flags_everything(spark):
    assert len(flagged(outliers.iqr_outliers(values_frame(spark, [5, 5, 5, 5]), "value"))) == 4


def test_mad_repair(spark):
    def repaired(values):
        out = outliers.mad_repair(values_frame(spark, values), "value")
        return [r.repaired for r in out.orderBy("id").collect()]
    assert repaired([1, 2, 3, 4, 100]) == [1, 2, 3, 4, 3]
    assert repaired([1, 2, 3, 4, 6]) == [1, 2, 3, 4, 6]
    assert repaired([5, 5, 5, 5, 99]) == [5, 5, 5, 5, 99]
    assert repaired([1, None, 3])[1] is None


def test_zscore_uses_population_std(spark):
    assert flagged(outliers.zscore_outliers(values_frame(spark, [0, 0, 0, 0, 10]), "value")) == [10.0]
    assert flagged(outliers.zscore_outliers(values_frame(spark, [3, 3, 3]), "value")) == []


def test_summary_quartiles_and_sample_std(spark):
    r = numeric_summary(values_frame(spark, [1, 2, 3, 4, None]), "value").first()
    assert (r.n, r.p25, r.p50, r.p75, r.min, r.max) == (4, 1.75, 2.5, 3.25, 1.0, 4.0)
    assert abs(r.std - 1.290994) < 1e-6
