"""Streaming jobs end at the batch result, whatever the micro-batches and after a restart."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from lendscope.functions.time import is_late, utc_date
from lendscope.operators.register import RegisterStore
from lendscope.plans import filings, market
from lendscope.sources import tables
from lendscope.streaming import jobs, queries
from lendscope.streaming.source import loan_stream


@pytest.fixture(scope="module")
def arriving(spark):
    """The odd loan table split into one file per arrival month, in a fresh folder."""
    loans = tables.loans(spark, data_dir("odd"))
    folder = tempfile.mkdtemp(dir="/tmp")
    months = sorted(r[0] for r in loans.select(F.date_format(utc_date("received_at"), "yyyy-MM"))
                    .distinct().collect())
    for i, m in enumerate(months):
        part = loans.where(F.date_format(utc_date("received_at"), "yyyy-MM") == m)
        part.coalesce(1).write.parquet(os.path.join(folder, "staging", f"{i:03d}"))
    return loans, folder, len(months)


def feed(folder, upto):
    """Move the first ``upto`` monthly files into the watched folder."""
    watched = os.path.join(folder, "watched")
    os.makedirs(watched, exist_ok=True)
    for i in range(upto):
        src_dir = os.path.join(folder, "staging", f"{i:03d}")
        for name in os.listdir(src_dir):
            if name.endswith(".parquet"):
                dst = os.path.join(watched, f"{i:03d}-{name}")
                if not os.path.exists(dst):
                    os.link(os.path.join(src_dir, name), dst)
    return watched


def rows(df):
    return sorted(map(tuple, df.collect()))


def lose_last_commit(root):
    """Leave a job's folder as a crash does: the last micro-batch's output is there,
    Spark's own note that it was done is not."""
    commits = f"{root}/checkpoint/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(f"{commits}/{name}")


def duplicate_keys(loans):
    return loans.groupBy("as_of_year", "respondent_id", "agency_code", "sequence_number").agg(
        F.count("*").alias("n"), F.min("received_at"), F.max("received_at")).where("n > 1")


JOBS = {
    "state_volume": (jobs.start_state_volume, jobs.state_volume_result, market.state_volume_share_df),
    "daily_arrivals": (jobs.start_daily_arrivals, jobs.daily_arrivals_result,
                       lambda loans: loans.groupBy(utc_date("received_at"), "as_of_year").agg(
                           F.count("*"), F.count_if(is_late("received_at", "as_of_year")))),
    "duplicate_keys": (jobs.start_duplicate_keys, jobs.duplicate_keys_result, duplicate_keys),
}


@pytest.mark.parametrize("name", JOBS)
def test_first_restart_after_a_crash_equals_batch(spark, arriving, name):
    start, result, batch = JOBS[name]
    loans, folder, n = arriving
    root = tempfile.mkdtemp(dir="/tmp")
    start(loan_stream(spark, feed(folder, n // 2), n // 4), root)
    lose_last_commit(root)
    start(loan_stream(spark, feed(folder, n), n // 2), root)
    assert rows(result(spark, root)) == rows(batch(loans))
    if name == "duplicate_keys":
        alerts = jobs.duplicate_alerts(spark, root)
        keys = alerts.select("as_of_year", "respondent_id", "agency_code", "sequence_number")
        assert keys.count() == keys.distinct().count() == batch(loans).count()


def test_results_without_their_checkpoint_are_not_continued(spark, arriving):
    loans, folder, n = arriving
    root = tempfile.mkdtemp(dir="/tmp")
    jobs.start_daily_arrivals(loan_stream(spark, feed(folder, n)), root)
    copy = tempfile.mkdtemp(dir="/tmp")
    shutil.copytree(f"{root}/out", f"{copy}/out")
    with pytest.raises(FileExistsError):
        jobs.start_daily_arrivals(loan_stream(spark, feed(folder, n)), copy)


def test_current_loans_wait_for_their_batch_entry(spark, arriving):
    loans, folder, n = arriving
    batches = tables.filing_batches(spark, data_dir("odd"))
    known_early = batches.where(F.col("batch_id") % 2 == 0)
    root = tempfile.mkdtemp(dir="/tmp")
    jobs.start_current_loans(loan_stream(spark, feed(folder, n // 2), n // 4), root)
    lose_last_commit(root)
    jobs.start_current_loans(loan_stream(spark, feed(folder, n), n // 2), root)
    for listed in (known_early, batches):
        got = jobs.current_loans_result(spark, root, listed)
        expected = filings.apply_resubmissions_df(loans, listed)
        assert got.count() == expected.count() > 0
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_current_loans_leave_out_replaced_rows_as_they_pile_up(spark, arriving):
    loans, folder, n = arriving
    batches = tables.filing_batches(spark, data_dir("odd"))
    root = tempfile.mkdtemp(dir="/tmp")
    jobs.start_current_loans(loan_stream(spark, feed(folder, n), 1), root, batches=lambda: batches)
    got, expected = jobs.current_loans_result(spark, root, batches), filings.apply_resubmissions_df(loans, batches)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    store = RegisterStore(spark, f"{root}/out")
    assert store.stored_rows(store.live_increments()).count() < loans.count()


def test_named_stream_resumes_in_its_folder(spark):
    root = tempfile.mkdtemp(dir="/tmp")
    first = rows(queries.streaming_state_volume(spark, data_dir("odd"), root))
    assert rows(queries.streaming_state_volume(spark, data_dir("odd"), root)) == first
