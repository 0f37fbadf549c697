"""Whole loan rows are neither sorted for a write nor shuffled to meet a small table."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from conftest import data_dir
from lendscope.operators.joins import enrich_with_lenders
from lendscope.operators.register import RegisterStore
from lendscope.plans import filings, prepare, repair
from lendscope.sources import ingest, sinks, tables


def test_partitioned_writes_need_no_sort(spark, tmp_path):
    spark.sql(f"CREATE TABLE by_year (n long, year long) USING parquet PARTITIONED BY (year) LOCATION '{tmp_path}'")
    write = "EXPLAIN INSERT INTO by_year SELECT id, id % 3 FROM range(9)"
    try:
        assert "Sort" in spark.sql(write).first()[0]
        with sinks.unsorted_writes(spark):
            assert "Sort" not in spark.sql(write).first()[0]
        assert "Sort" in spark.sql(write).first()[0]
    finally:
        spark.sql("DROP TABLE by_year")


@pytest.mark.parametrize("write", [
    lambda spark, loans, out: sinks.write_table(loans, out, ["as_of_year"]),
    lambda spark, loans, out: RegisterStore(spark, out).write_rows(loans, "one"),
    lambda spark, loans, out: ingest.ingest_loan_records(spark, tables.table_path(data_dir("odd"), "loan_records"), out),
])
def test_loan_tables_are_written_that_way(spark, tmp_path, monkeypatch, write):
    settings, parquet = [], DataFrameWriter.parquet

    def noted(writer, *args, **kwargs):
        settings.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    write(spark, tables.loans(spark, data_dir("odd")), str(tmp_path / "out"))
    assert settings == [str(sinks.OPEN_FILES)]


@pytest.mark.parametrize("small, report", [
    (tables.institutions, enrich_with_lenders),
    (tables.filing_batches, filings.apply_resubmissions_df),
    (None, lambda loans, _: repair.repair_state_and_flag_df(loans)),
])
def test_loans_stay_in_place_whatever_size_spark_expects(spark, small, report):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
        joined = report(tables.loans(spark, data_dir("odd")), small and small(spark, data_dir("odd")))
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_exported_states_are_compressed_json_lines(spark, tmp_path):
    manifest = prepare.export_loans_json_by_state(spark, data_dir("sf0.001"), str(tmp_path))
    files = [name for _, _, names in os.walk(tmp_path) for name in names if name.startswith("part-")]
    assert files and all(name.endswith(".json.gz") for name in files)
    (run,) = tmp_path.iterdir()
    written = {row.state_key: row["count"] for row in spark.read.json(str(run)).groupBy("state_key").count().collect()}
    assert written == {row.state: row.n_rows for row in manifest.collect() if row.n_rows}
