"""Joins of the loan fact table to its small dimensions.

The lender panel and the filing-batch list are far smaller than the loan
register (one row per lender-year or per file against one row per loan), so
they are broadcast up to a number of rows, which spares the register a shuffle; anything
larger falls back to a shuffled join, where adaptive execution still splits skewed keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.sources.schema import FILING_KEY, PANEL_COLUMNS

#: Rows up to which the smaller side of a join is broadcast.
BROADCAST_ROWS = 1_000_000


def small_side(side: DataFrame) -> DataFrame:
    """``side``, the right and much smaller one of a join, marked so that the other side's rows are never sorted.

    Up to ``BROADCAST_ROWS`` rows are broadcast, unless the session has broadcasts switched off;
    Spark's guess of a size in bytes would often shuffle the other side. More rows are shuffled and hashed.
    """
    allowed = not side.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    if allowed and side.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        return F.broadcast(side)
    return side.hint("shuffle_hash")


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition where equal values match and a null matches a null."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def enrich_with_lenders(loans: DataFrame, panel: DataFrame,
                        panel_columns: list[str] | None = None) -> DataFrame:
    """Left-join loans to their lender-panel rows on year, respondent and agency.

    A loan matching k panel rows gives k rows; an unmatched loan keeps one row
    with null panel columns. Output: the loan columns, then the panel columns.
    """
    panel_columns = PANEL_COLUMNS if panel_columns is None else panel_columns
    right = panel.select(*[F.col(k).alias(f"_p_{k}") for k in FILING_KEY], *panel_columns)
    cond = reduce(lambda a, b: a & b,
                  [loans[k].eqNullSafe(right[f"_p_{k}"]) for k in FILING_KEY])
    joined = loans.join(small_side(right), cond, "left")
    return joined.select(*[loans[c] for c in loans.columns], *[right[c] for c in panel_columns])


def lender_names(panel: DataFrame) -> DataFrame:
    """Panel key with the lender name, for rows that carry a name.

    Reports group lenders by this name; a key with k named rows counts its
    loans k times, as the enrichment join does.
    """
    return (panel.where(F.col("respondent_name_ts").isNotNull())
            .select(*FILING_KEY, F.col("respondent_name_ts").alias("lender")))


def attach_lender_names(counts: DataFrame, panel: DataFrame) -> DataFrame:
    """Inner-join pre-aggregated loan counts (keyed by filing) to lender names.

    ``counts`` is expected to be already aggregated by the filing key and the
    report's own dimensions, so the join runs on thousands of rows rather than
    on every loan, and a lender holding a third of all loans costs no more
    than any other.
    """
    names = lender_names(panel)
    cond = null_safe_on(counts, names, FILING_KEY)
    out_cols = [counts[c] for c in counts.columns if c not in FILING_KEY]
    return counts.join(names, cond, "inner").select(*[counts[k] for k in FILING_KEY],
                                                     *out_cols, names["lender"])

