"""Preparing loan tables: landing, enrichment with lenders, loan-size classes, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.numeric import percent
from lendscope.operators.deciles import edge_table, with_loan_size
from lendscope.operators.joins import enrich_with_lenders, null_safe_on
from lendscope.operators.shares import conforming, non_null
from lendscope.session import run_folder
from lendscope.sources import export, ingest, tables
from lendscope.sources.sinks import write_table
from lendscope.sources.schema import FILING_KEY, LOAN_ROW_ID

def joined_amounts(loans: DataFrame, panel: DataFrame) -> DataFrame:
    """Loan amounts with the number of rows (``n_rows``) that carry them once loans are enriched.

    Loans are counted per filing first, so only the counts meet the panel.
    """
    amounts = (loans.where(F.col("loan_amount_000").isNotNull())
               .groupBy(*FILING_KEY, "loan_amount_000").agg(F.count(F.lit(1)).alias("_loans")))
    matches = panel.groupBy(*FILING_KEY).agg(F.count(F.lit(1)).alias("_matches"))
    joined = amounts.join(matches, null_safe_on(amounts, matches, FILING_KEY), "left")
    return joined.select("loan_amount_000",
                         (F.col("_loans") * F.coalesce("_matches", F.lit(1))).alias("n_rows"))


def enriched_with_classes(loans: DataFrame, panel: DataFrame, states: list[str] | None = None) -> DataFrame:
    """Loans left-joined to the panel, then labelled by amount decile over all joined rows.

    ``states`` keeps only the loans of these states; the deciles stay those of all.
    """
    kept = loans if states is None else loans.where(F.col("state").isin(states))
    return with_loan_size(enrich_with_lenders(kept, panel), edges_from=joined_amounts(loans, panel),
                          rows="n_rows")


def loan_size_deciles_df(loans: DataFrame) -> DataFrame:
    """Every loan's row id, amount, bin number and class label (edges over all loans)."""
    return with_loan_size(loans.select(*LOAN_ROW_ID, "loan_amount_000"))


def decile_mix_by_state_df(loans: DataFrame) -> DataFrame:
    """How each state's conforming loans spread over the ten classes (edges over all loans)."""
    binned = with_loan_size(loans.select("state", "loan_amount_000", "conventional_conforming_flag"))
    base = non_null(conforming(binned), "state", "loan_amount_000")
    counts = (base.groupBy("state", "loan_amount_bin", "loan_amount_size")
              .agg(F.count(F.lit(1)).alias("n_loans")))
    state_total = F.sum("n_loans").over(Window.partitionBy("state"))
    return counts.select("state", "loan_amount_bin", "loan_amount_size", "n_loans",
                         percent(F.col("n_loans"), state_total).alias("percent"))


# ---- queries over a folder of tables -------------------------------------------------

def ingest_loan_records(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """Land the loan register (Parquet or CSV) as a typed table by year, quarantining bad rows."""
    return ingest.ingest_loan_records(spark, tables.table_path(base_dir, "loan_records", fmt),
                                      run_folder(spark, "ingest"), fmt)


def ingest_institutions(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """Land the lender panel (Parquet or CSV) as a typed table, quarantining bad rows."""
    return ingest.ingest_institutions(spark, tables.table_path(base_dir, "institutions", fmt),
                                      run_folder(spark, "ingest"), fmt)


def land_csv_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land ``loan_records.csv`` and ``institutions.csv`` as typed tables; return the loans.

    Both may be single files or folders of files. The tables and the quarantined rows
    stand under ``out_dir``, if given.
    """
    out_dir = out_dir or run_folder(spark, "csv_landing")
    ingest.ingest_institutions(spark, tables.table_path(base_dir, "institutions", "csv"), out_dir, "csv")
    return ingest.ingest_loan_records(spark, tables.table_path(base_dir, "loan_records", "csv"), out_dir, "csv")


def enrich_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every loan left-joined to its lender-panel rows."""
    return enrich_with_lenders(tables.loans(spark, base_dir), tables.institutions(spark, base_dir))


def prepare_enriched_loans(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the enriched, class-labelled loans table (to ``out_dir``, if given) and return it."""
    enriched = enriched_with_classes(tables.loans(spark, base_dir), tables.institutions(spark, base_dir))
    return write_table(enriched, f"{out_dir or run_folder(spark, 'prepare')}/enriched_loans", ["as_of_year"])


def loan_size_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every loan labelled with its amount decile class."""
    return loan_size_deciles_df(tables.loans(spark, base_dir))


def decile_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eleven loan-amount decile edges with each bin's label and loan count."""
    return edge_table(tables.loans(spark, base_dir))


def decile_mix_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each state's conforming loans spread over the ten loan-size classes."""
    return decile_mix_by_state_df(tables.loans(spark, base_dir))


def json_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every loan row as one JSON object text with sorted keys and nulls kept."""
    return export.json_records(tables.loans(spark, base_dir), LOAN_ROW_ID)


def export_state_selection(spark: SparkSession, base_dir: str,
                           states: str = " va, md ,XX, Tx,va") -> DataFrame:
    """The export's state argument resolved against the states present in the loans."""
    return export.state_selection(spark, tables.loans(spark, base_dir), states)


def export_loans_json_by_state(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the conforming enriched loans as gzipped JSON Lines per state, and return the manifest."""
    enriched = enriched_with_classes(tables.loans(spark, base_dir), tables.institutions(spark, base_dir))
    _, manifest = export.export_json_by_state(enriched, out_dir or run_folder(spark, "export"), compression="gzip")
    return manifest


def export_loans_json_selected(spark: SparkSession, base_dir: str,
                               states: str = " va, md ,XX, Tx,va", out_dir: str | None = None) -> DataFrame:
    """Export every enriched loan (no conforming filter) of the states in an argument string, gzipped.

    The argument is split on commas, trimmed and upper-cased; codes that are
    not stored states are ignored. Returns the manifest of rows written per
    selected state.
    """
    enriched = enriched_with_classes(tables.loans(spark, base_dir), tables.institutions(spark, base_dir),
                                     export.parse_state_argument(states))
    _, manifest = export.export_json_by_state(enriched, out_dir or run_folder(spark, "export"), states=states,
                                              conforming_only=False, compression="gzip")
    return manifest
