"""Equal-frequency loan-size classes.

The eleven edges are exact, linearly interpolated quantiles of all non-null
amounts, computed once by a global aggregate that Spark runs as a scalar
subquery; each row is then binned by comparing its amount with the nine
inner edges, inside generated code. Bin i holds amounts in
(edge i-1, edge i] and bin 1 also holds the minimum. Repeated edges make
equal-frequency classes meaningless, so the job fails on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.session import checkpoint_root
from lendscope.sources.schema import LOAN_SIZE_LABELS

PROBABILITIES = [i / 10 for i in range(11)]


def decile_edges_column(df: DataFrame, value: str = "loan_amount_000", rows: str | None = None) -> Column:
    """The eleven edges (rounded to nine places) over ``df``, as an array-valued scalar subquery.

    ``rows`` may name a column that says for how many rows each value stands.
    """
    frequency = F.lit(1) if rows is None else F.col(rows)
    edges = F.transform(F.percentile(F.col(value), PROBABILITIES, frequency), lambda e: F.round(e, 9))
    return df.where(F.col(value).isNotNull()).select(edges).scalar()


def bin_of(x: Column, edges: Column) -> Column:
    """Bin number 1-10 of ``x``; null for a null ``x``; fails when two edges are equal."""
    inner = F.slice(edges, 2, 9)
    bin_no = (F.size(F.filter(inner, lambda e: x > e)) + 1).cast("int")
    repeated = F.size(F.array_distinct(edges)) < F.size(edges)
    return (F.when(repeated, F.raise_error(F.concat(
                F.lit("loan-size deciles have repeated edges: "),
                F.array_join(edges.cast("array<string>"), ", "))).cast("int"))
            .when(x.isNotNull(), bin_no))


def label_of(bin_no: Column, labels: list[str] = LOAN_SIZE_LABELS) -> Column:
    """The class label of a bin number (null for null)."""
    return F.when(bin_no.isNotNull(), F.element_at(F.array(*[F.lit(s) for s in labels]), bin_no))


def with_loan_size(df: DataFrame, value: str = "loan_amount_000",
                   edges_from: DataFrame | None = None, rows: str | None = None) -> DataFrame:
    """Add ``loan_amount_bin`` and ``loan_amount_size`` to every row of ``df``.

    Edges come from ``edges_from`` (``df`` itself by default), before any filter;
    its column ``rows``, if given, says for how many rows each of its values stands.
    """
    edges = decile_edges_column(df if edges_from is None else edges_from, value, rows)
    binned = df.withColumn("_edges", edges).withColumn(
        "loan_amount_bin", bin_of(F.col(value), F.col("_edges")))
    return binned.withColumn("loan_amount_size", label_of(F.col("loan_amount_bin"))).drop("_edges")


def edge_table(df: DataFrame, value: str = "loan_amount_000") -> DataFrame:
    """Eleven rows: edge number, edge, the label of the bin it closes, and that bin's loans.

    One pass over ``df`` builds the histogram of distinct amounts (combined
    map-side, checkpointed: one row per distinct amount); the edges are the
    frequency-weighted exact quantiles of that histogram, and the bin counts
    are sums over it, so the loans are read once.
    """
    checkpoint_root(df.sparkSession)
    hist = (df.where(F.col(value).isNotNull()).groupBy(value)
            .agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True))
    edges = (hist.select(F.transform(F.percentile(F.col(value), PROBABILITIES, F.col("_n")),
                                     lambda e: F.round(e, 9)).alias("edges")))
    edges_col = edges.scalar()
    counts = (hist.withColumn("_edges", edges_col)
              .withColumn("loan_amount_bin", bin_of(F.col(value), F.col("_edges")))
              .groupBy("loan_amount_bin").agg(F.sum("_n").alias("n_loans")))
    rows = edges.select(F.posexplode("edges").alias("edge_no", "edge"))
    # ``counts`` has one row per bin, at most ten.
    joined = rows.join(F.broadcast(counts), rows["edge_no"] == counts["loan_amount_bin"], "left")
    return joined.select(
        F.col("edge_no").cast("int").alias("edge_no"), F.col("edge").cast("double").alias("edge"),
        F.when(F.col("edge_no") > 0, label_of(F.col("edge_no"))).alias("loan_amount_size"),
        F.coalesce(F.col("n_loans"), F.lit(0)).cast("long").alias("n_loans"))
