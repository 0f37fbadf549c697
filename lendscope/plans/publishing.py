"""All market reports in one run, from one stored register.

Every report is a table of its own. They are published together: a reader sees all reports
of a run or none of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.plans import filings, lenders, market, metrics
from lendscope.session import run_folder
from lendscope.sources import tables
from lendscope.sources.publication import publish, published

# Columns that name what a report row is about, and their names in the combined list.
SUBJECTS = {"as_of_year": "as_of_year", "state": "state", "lender": "lender",
            "loan_purpose_description": "purpose", "item": "item"}


def market_reports(loans: DataFrame, panel: DataFrame, states: list[str], top: int,
                   column: str) -> dict[str, DataFrame]:
    """The reports by name; ``column``'s values are called ``item``.

    Shares, and the lenders chosen, are those of the whole market; ``states`` cuts the
    reports by state afterwards. ``top`` rows of each state choose the lenders by year.
    """
    measured = metrics.market_metrics_df(loans.withColumn("item", F.col(column).cast("string")), "item")
    return {
        "state_volume_share": market.state_volume_share_df(loans, states),
        "state_amount_share": market.state_amount_share_df(loans, states),
        "top_lenders_by_year": lenders.top_lenders_by_year_df(loans, panel, top, states),
        "top_lenders_by_purpose": lenders.top_lenders_by_purpose_df(loans, panel, states=states),
        "purpose_by_state": market.purpose_by_state_df(loans),
        "purpose_by_year": market.purpose_by_year_df(loans),
        "market_metrics": measured,
    }


def report_measures(name: str, report: DataFrame) -> DataFrame:
    """A report as one row for each of its rows and measures."""
    measures = [field.name for field in report.schema.fields
                if field.name not in SUBJECTS and isinstance(field.dataType, T.NumericType)]
    subjects = [(F.col(c) if c in report.columns else F.lit(None).cast("int" if c == "as_of_year" else "string"))
                .alias(alias) for c, alias in SUBJECTS.items()]
    values = report.select(F.lit(name).alias("report"), *subjects, *[F.col(m).cast("double") for m in measures])
    return values.unpivot(["report", *SUBJECTS.values()], measures, "measure", "value")


def publish_market_reports(spark: SparkSession, base_dir: str, states: list[str] = ("VA", "MD"), top: int = 5,
                           column: str = "agency_code_description", root: str | None = None) -> DataFrame:
    """Publish all market reports of the unique register and return their measures in one list.

    ``root`` is the folder of publications; each run replaces what readers see there.
    """
    root = root or run_folder(spark, "reports")
    register = filings.unique_loan_register(spark, base_dir)
    publish(spark, root, market_reports(register, tables.institutions(spark, base_dir), list(states), top, column))
    return reduce(DataFrame.unionByName,
                  [report_measures(name, report) for name, report in published(spark, root).items()])
