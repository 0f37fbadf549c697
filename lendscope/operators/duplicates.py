"""Duplicate-key detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: list[str], name: str = "row_count") -> DataFrame:
    """Keys held by more than one row, with how many rows share each; null is a value.

    The count is combined map-side, so a key that holds a third of all rows
    still moves one partial count per task.
    """
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) > 1))
