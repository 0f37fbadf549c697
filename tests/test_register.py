"""The incremental register load: exactly once across stops, crashes and reruns."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from lendscope.operators.register import RegisterStore, current_batches, load_increment
from lendscope.plans import filings
from lendscope.sources import tables

CUT = dt.datetime(2014, 1, 1, tzinfo=dt.timezone.utc)


def new_store(spark):
    return RegisterStore(spark, tempfile.mkdtemp(dir="/tmp"))


def report_rows(report):
    return sorted(tuple(r) for r in report.collect())


def assert_current(store, loans, batches):
    got, expected = store.current_rows(), filings.apply_resubmissions_df(loans, batches)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0


@pytest.fixture(scope="module")
def inputs(spark):
    base = data_dir("odd")
    return tables.loans(spark, base), tables.filing_batches(spark, base)


def test_loads_in_parts_equal_one_load(spark, inputs):
    loans, batches = inputs
    at_once, in_parts = new_store(spark), new_store(spark)
    load_increment(at_once, loans, batches)
    assert 0 < load_increment(in_parts, loans, batches, arrived_before=CUT) < batches.count()
    assert_current(in_parts, loans, batches.where(F.col("received_at") < F.lit(CUT)))
    load_increment(in_parts, loans, batches)
    assert report_rows(filings.register_report(in_parts)) == report_rows(filings.register_report(at_once))
    assert_current(in_parts, loans, batches)
    # Rerunning with nothing pending changes nothing.
    assert load_increment(in_parts, loans, batches) == 0


def test_crash_before_commit_loads_no_row_twice(spark, inputs):
    loans, batches = inputs
    store = new_store(spark)
    # A crash leaves the rows of its increment without a ledger entry.
    store.write_rows(loans, "stopped")
    assert store.current_rows().count() == 0
    load_increment(store, loans, batches)
    assert_current(store, loans, batches)


def test_lower_submission_arriving_later_never_replaces(spark, inputs):
    loans, batches = inputs
    store = new_store(spark)
    # Load every filing's highest submission first, then the older ones.
    load_increment(store, loans, current_batches(batches))
    load_increment(store, loans, batches)
    assert_current(store, loans, batches)


def test_named_load_resumes_in_its_folder(spark):
    root = tempfile.mkdtemp(dir="/tmp")
    first = report_rows(filings.incremental_batch_load(spark, data_dir("odd"), root))
    stored = RegisterStore(spark, root).ledger().select("increment").distinct().count()
    assert report_rows(filings.incremental_batch_load(spark, data_dir("odd"), root)) == first
    assert RegisterStore(spark, root).ledger().select("increment").distinct().count() == stored == 1


def test_compaction_drops_superseded_rows_and_keeps_the_register(spark, inputs):
    loans, batches = inputs
    store = new_store(spark)
    older = batches.join(current_batches(batches).select("batch_id"), "batch_id", "left_anti")
    assert load_increment(store, loans, older) > 0
    load_increment(store, loans, batches)
    first, second = store.live_increments()
    assert store.stored_rows([first]).count() > 0
    # All rows of the first increment have been replaced, the second holds none such.
    assert store.compact() == 1
    assert first not in store.live_increments() and second in store.live_increments()
    assert store.stored_rows(store.live_increments()).count() == store.current_rows().count()
    assert_current(store, loans, batches)
    assert store.compact() == 0 and load_increment(store, loans, batches) == 0


def test_a_merge_writes_only_the_filings_that_changed(spark, inputs, monkeypatch):
    loans, batches = inputs
    store = new_store(spark)
    load_increment(store, loans, batches.where("submission_no = 1"))
    before = set(store.live_increments())
    load_increment(store, loans, batches)
    (added,) = set(store.live_increments()) - before
    filings_changed = batches.where("submission_no > 1").select("batch_id")
    assert store.stored_rows([added]).join(filings_changed, "batch_id", "left_anti").count() == 0
    assert_current(store, loans, batches)
    # Many small increments are put together.
    assert store.compact() == 0
    monkeypatch.setattr("lendscope.operators.register.MOST_INCREMENTS", 1)
    assert store.compact() == 2 and len(store.live_increments()) == 1
    assert_current(store, loans, batches)
