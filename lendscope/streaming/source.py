"""Stream sources and the per-micro-batch output layout shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.sources.schema import LOAN_RECORDS
from lendscope.sources.tables import path_exists, read_if_written

GLOB_CHARS = set("*?[]{}")


def file_source_path(path: str) -> str:
    """A path the streaming file source accepts for ``path``.

    The file source reads folders or glob patterns; a single file is turned
    into a pattern that matches only itself by wrapping its last character
    in a character class.
    """
    path = path.rstrip("/")
    if any(ch in GLOB_CHARS for ch in path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def loan_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Loan register rows arriving as Parquet files under ``path`` (a folder, file or pattern)."""
    reader = spark.readStream.schema(LOAN_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(file_source_path(path))


def write_epoch(df: DataFrame, out_dir: str, epoch_id: int) -> None:
    """Add one micro-batch's output of whole values per key to ``<out_dir>/epoch=<id>``.

    A micro-batch that a restarted query runs again has the same input and state, so
    it adds the same rows once more; readers take one value per key.
    """
    df.write.mode("append").parquet(f"{out_dir}/epoch={epoch_id}")


def read_epochs(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Every micro-batch's output under ``out_dir``, with its ``epoch`` (empty if none yet)."""
    return read_if_written(spark, out_dir, f"{schema}, epoch bigint")


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest epoch for every key: the current value of an update-mode result.

    ``max_by`` combines map-side, so a key updated in every micro-batch does
    not gather its whole history in one task.
    """
    values = [c for c in updates.columns if c not in keys and c != "epoch"]
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def start_query(spark: SparkSession, writer, root: str, available_now: bool = True,
                interval: str = "1 minute"):
    """Start or resume a streaming write whose results are in ``<root>/out``.

    The checkpoint is ``<root>/checkpoint``. Results without it would be mixed with
    those of a query that starts anew, so that is an error.

    With ``available_now`` the query consumes everything present, in as many
    micro-batches as the source options give, and returns once done (a
    scheduled run); otherwise it keeps running on a processing-time trigger
    of ``interval`` and the running query is returned.
    """
    checkpoint = f"{root}/checkpoint"
    if path_exists(spark, f"{root}/out") and not path_exists(spark, f"{checkpoint}/metadata"):
        raise FileExistsError(f"{root} has results but no checkpoint to go on from; give a new folder")
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=interval).start()
