"""JSON output: one object text per row, and a per-state JSON Lines export.

Objects carry every column with keys in ascending order and nulls written as
``null``; timestamps are ISO-8601 with microseconds and the UTC offset, so
they name the same instant in any session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.shares import conforming
from lendscope.sources.sinks import unsorted_writes

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def json_object(df: DataFrame, columns: list[str] | None = None):
    """A column holding each row as one JSON object with sorted keys and nulls kept."""
    names = sorted(df.columns if columns is None else columns)
    return F.to_json(F.struct(*[F.col(c) for c in names]), JSON_OPTIONS)


def json_records(df: DataFrame, id_columns: list[str]) -> DataFrame:
    """``id_columns`` plus ``json``, the whole row as one JSON object text."""
    return df.select(*id_columns, json_object(df).alias("json"))


def state_positions(states) -> dict[str, int]:
    """State codes of an argument with their first place in it, counting from 1.

    The argument is a comma-separated string or a list; its pieces are trimmed and upper-cased.
    """
    pieces = states.split(",") if isinstance(states, str) else list(states or [])
    positions: dict[str, int] = {}
    for position, piece in enumerate(pieces, 1):
        positions.setdefault(str(piece).strip().upper(), position)
    return positions


def parse_state_argument(states) -> list[str]:
    """The different state codes of an argument, in order of first appearance."""
    return list(state_positions(states))


def state_selection(spark: SparkSession, loans: DataFrame, states) -> DataFrame:
    """The requested codes that equal a stored state exactly, with their first position (from 1)."""
    positions = state_positions(states)
    requested = spark.createDataFrame(list(positions.items()), "state string, position int")
    present = loans.where(F.col("state").isin(list(positions))).select("state").distinct()
    return requested.join(present, "state", "left_semi")


def default_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")


# Most rows in one exported file.
ROWS_PER_FILE = 1_000_000


def export_json_by_state(loans: DataFrame, out_dir: str, states=None,
                         conforming_only: bool = True, run_id: str | None = None,
                         rows_per_file: int = ROWS_PER_FILE, compression: str = "none") -> tuple[str, DataFrame]:
    """Write rows as JSON Lines under ``<out_dir>/<run_id>/state_key=<state>/``.

    Valid states are the distinct non-null states of all rows of ``loans``;
    ``states`` (None for all, or a string or list of codes) narrows them.
    Only ``conforming_only=True`` filters rows to the conforming market.
    Rows with a null state are never written. Files are compressed as ``compression`` says.

    Spark gathers each state's rows and splits those of large states over
    several tasks, by their size in bytes. Returns the run folder and the manifest
    (rows written per valid state, 0 if none); write errors propagate.
    """
    target = f"{out_dir.rstrip('/')}/{run_id or default_run_id()}"
    rows = loans.where(F.col("state").isNotNull())
    if states is not None:
        rows = rows.where(F.col("state").isin(parse_state_argument(states)))
    selected = F.col("conventional_conforming_flag") == "Y" if conforming_only else F.lit(True)
    written = conforming(rows) if conforming_only else rows
    with unsorted_writes(loans.sparkSession):
        (written.select(*sorted(loans.columns), F.col("state").alias("state_key"))
         .hint("rebalance", F.col("state_key"))
         .write.mode("errorifexists").options(**JSON_OPTIONS, compression=compression)
         .option("maxRecordsPerFile", rows_per_file).partitionBy("state_key").json(target))
    manifest = rows.groupBy("state").agg(F.count_if(selected).cast("long").alias("n_rows"))
    return target, manifest
