"""JSON output: exact round trips of the per-row objects and of the per-state export."""

import datetime as dt
import json
import os
import tempfile

import pytest

from conftest import data_dir
from fixtures import market_loans
from lendscope.sources import export, tables
from lendscope.sources.schema import LOAN_ROW_ID


def test_json_records_round_trip(spark):
    loans = tables.loans(spark, data_dir("odd"))
    rows = export.json_records(loans, LOAN_ROW_ID).limit(2000).collect()
    names = sorted(loans.columns)
    originals = {}
    for r in loans.collect():
        originals.setdefault(tuple(r[c] for c in LOAN_ROW_ID), []).append(r)
    for r in rows:
        obj = json.loads(r.json)
        assert list(obj) == names
        candidates = originals[tuple(r[c] for c in LOAN_ROW_ID)]
        ok = False
        for orig in candidates:
            same = True
            for c in names:
                v = orig[c]
                if isinstance(v, dt.datetime):
                    parsed = dt.datetime.fromisoformat(obj[c]).astimezone(dt.timezone.utc).replace(tzinfo=None)
                    same &= parsed == v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else \
                        obj[c] is not None
                else:
                    same &= obj[c] == v
            ok |= same
        assert ok, r.json


def test_export_writes_each_state_and_lists_empty_ones(spark):
    loans = market_loans(spark)
    out = tempfile.mkdtemp(dir="/tmp")
    target, manifest = export.export_json_by_state(loans, out, run_id="run1", rows_per_file=2)
    assert sorted(map(tuple, manifest.collect())) == [("DC", 0), ("MD", 2), ("VA", 7)]
    written = spark.read.json(target)
    counts = {r.state_key: r["count"] for r in written.groupBy("state_key").count().collect()}
    assert counts == {"MD": 2, "VA": 7}
    # Keys are sorted and nulls are kept in every written line.
    some_file = next(os.path.join(dp, f) for dp, _, fs in os.walk(target) for f in fs
                     if f.endswith(".json"))
    with open(some_file) as fh:
        line = json.loads(fh.readline())
    assert list(line) == sorted(loans.columns)
    assert "applicant_income_000" in line and line["applicant_income_000"] is None


def test_export_state_argument(spark):
    loans = market_loans(spark)
    out = tempfile.mkdtemp(dir="/tmp")
    _, manifest = export.export_json_by_state(loans, out, states=" va, xx ,Md", run_id="r")
    assert sorted(map(tuple, manifest.collect())) == [("MD", 2), ("VA", 7)]
    sel = export.state_selection(spark, loans, " va, md ,XX, Tx,va")
    assert sorted(map(tuple, sel.collect())) == [("MD", 2), ("VA", 1)]


def test_csv_landing_keeps_padded_markers(spark):
    folder = tempfile.mkdtemp(dir="/tmp")
    path = os.path.join(folder, "loans.csv")
    # A made-up two-line register: padded markers, a leading-zero id, a row
    # without an id and one with an unreadable number.
    with open(path, "w") as fh:
        fh.write("as_of_year,respondent_id,agency_code,sequence_number,state,applicant_income_000\n")
        fh.write("2012,0012,1,1, NA,NA   \n")
        fh.write("2012,,1,2,VA,12\n")
        fh.write("2012,0013,1,three,VA,12\n")
    from lendscope.sources.ingest import ingest_loan_records, read_quarantine
    landed = ingest_loan_records(spark, path, os.path.join(folder, "out"), fmt="csv")
    r = landed.collect()
    assert len(r) == 1
    assert (r[0].respondent_id, r[0].state, r[0].applicant_income_000) == ("0012", None, "NA   ")
    aside = read_quarantine(spark, os.path.join(folder, "out"), "loan_records")
    assert sorted(aside.select("respondent_id", "unreadable_cells").collect(), key=str) == [
        ("0013", ["sequence_number=three"]), (None, [])]


def test_command_line_passes_job_arguments():
    from lendscope.__main__ import parse_settings
    from lendscope.catalog import JOBS
    assert parse_settings(JOBS["state_volume_share_selected"], ["states=VA, TX"]) == {"states": ["VA", "TX"]}
    assert parse_settings(JOBS["metrics_by_county"], ["column=state", "top=3"]) == {"column": "state", "top": 3}
    assert parse_settings(JOBS["ingest_loan_records"], ["fmt=csv"]) == {"fmt": "csv"}
    with pytest.raises(ValueError):
        parse_settings(JOBS["distinct_states"], ["top=3"])
