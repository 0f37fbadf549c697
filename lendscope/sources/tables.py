"""Typed reads of the input tables from a folder of Parquet (or CSV) files."""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from lendscope.functions.text import MISSING_TOKENS
from lendscope.sources.schema import SCHEMAS


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the declared schema.

    Binding the declared types keeps ids such as ``0012`` as text and lets the
    Parquet reader prune columns and push filters for every query built on it.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder stands at ``path``, on whatever storage Spark reads."""
    try:
        spark.read.option("recursiveFileLookup", True).text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def read_if_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty one when nothing has been written there yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


# Column of a CSV read that names the cells whose text doesn't fit the declared type.
UNREADABLE = "unreadable_cells"

# Column that keeps the raw text of a CSV record with too few or too many cells.
_BROKEN = "_broken_record"

_CSV_OPTIONS = {
    "header": True, "escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": True,
    "ignoreTrailingWhiteSpace": False, "columnNameOfCorruptRecord": _BROKEN,
}


def _reader_path(uri: str) -> str:
    """A file's own path for Spark's readers, which take special signs for patterns."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(uri))


def _csv_file_groups(spark: SparkSession, path: str) -> list[tuple[list[str], bool]]:
    """CSV files under ``path`` that can be read together, and whether their records may span lines.

    Files belong together when they have the same header line. A line with an odd
    number of quotes opens or closes a cell that goes on in the next one. Only files with
    such lines must be read whole by one task each; Spark splits all others.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"))
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    # Collecting the remainders lets Spark hash by file; with bool_or it would sort all lines first.
    files = (lines.groupBy("file")
             .agg(F.min_by("value", F.when(F.col("start") == 0, F.col("at"))).alias("header"),
                  F.collect_set(quotes % 2).alias("remainders"))
             .select("file", "header", F.array_contains("remainders", 1).alias("spans")))
    groups: dict[tuple[str, bool], list[str]] = {}
    for row in files.orderBy("file").collect():
        groups.setdefault((row.header, row.spans), []).append(_reader_path(row.file))
    return [(members, spans) for (_, spans), members in groups.items()]


def _whole_number(text: Column, kind: T.DataType) -> Column:
    """Text as a whole number; tables with gaps are often saved with ``12.0`` for 12."""
    return F.regexp_replace(F.trim(text), r"^([+-]?[0-9]+)[.]0*$", "$1").try_cast(kind)


def _typed_cell(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, (T.IntegerType, T.LongType)):
        return _whole_number(text, kind)
    value = F.trim(text).try_cast(kind)
    return F.when(~F.isnan(value), value) if isinstance(kind, T.DoubleType) else value


def _typed_csv(raw: DataFrame, name: str) -> DataFrame:
    """The declared columns of a CSV read as text, found by header name, and ``unreadable_cells``."""
    present = {c.strip().lower(): c for c in raw.columns if c != _BROKEN}
    columns, unreadable = [], [F.when(F.col(_BROKEN).isNotNull(), F.concat(F.lit("record="), _BROKEN))]
    for field in SCHEMAS[name].fields:
        if field.name not in present:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        cell = F.ltrim(F.col(f"`{present[field.name]}`"))
        text = F.when(~cell.isin(MISSING_TOKENS), cell)
        if isinstance(field.dataType, T.StringType):
            columns.append(text.alias(field.name))
            continue
        value = _typed_cell(text, field.dataType)
        columns.append(value.alias(field.name))
        is_missing = F.trim(text).isin(MISSING_TOKENS)
        unreadable.append(F.when(value.isNull() & ~is_missing, F.concat(F.lit(f"{field.name}="), text)))
    return raw.select(*columns, F.array_compact(F.array(*unreadable)).alias(UNREADABLE))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read CSV files of one of the tables: a file, a folder or a pattern.

    Columns are found by header name in every file, whatever their order or case;
    declared columns that a file lacks are null, others are left out. Quoted cells may
    hold commas, doubled quotes and line breaks. Every cell loses its leading spaces and
    is null if it then is a missing-value token; text is otherwise kept as it stands, so
    leading zeros and hand-typed values survive. Times without a zone are in the
    session's. A cell that holds no value of its type becomes null and is listed in
    ``unreadable_cells`` as ``column=text``; so is a record with too few or too many
    cells, as ``record=text``.
    """
    parts = []
    for files, spans in _csv_file_groups(spark, path):
        reader = spark.read.options(**_CSV_OPTIONS, multiLine=spans)
        names = reader.csv(files[0]).columns
        schema = T.StructType([T.StructField(c, T.StringType()) for c in [*names, _BROKEN]])
        parts.append(_typed_csv(reader.schema(schema).csv(files), name))
    if not parts:
        empty = T.StructType([*SCHEMAS[name].fields, T.StructField(UNREADABLE, T.ArrayType(T.StringType()))])
        return spark.createDataFrame([], empty)
    return reduce(DataFrame.unionByName, parts)


def loans(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "loan_records")


def institutions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "institutions")


def filing_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "filing_batches")
