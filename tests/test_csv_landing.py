"""CSV files land as typed tables whatever their column order, quoting and line breaks."""

import datetime as dt
import os
import tempfile

import pytest

from lendscope.plans import prepare
from lendscope.sources import ingest, tables

# Made-up registers and panels, with the slips that such files hold.
LOANS_2012 = '''\
as_of_year,respondent_id,agency_code,sequence_number,received_at,state,loan_amount_000,conforming_limit_000,county_name
2012,0012,1,1,2013-01-15T10:22:33.123456Z, Y,100.0,417.5,"Prince George, ""PG"""
2012,0012,1,2,2013-01-15T10:22:33+02:00,NA  ,NaN,NaN,\xe9t\xe9
2012,,1,3,,VA,1,1,x
2012,0012,1,four,,VA,1,1,x
2012,0012,1,5,,VA,12.5,1,x
2012,0012,1,6,,VA
'''
# Another order of columns, and a cell that goes on in the next line.
LOANS_2013 = '''\
County_Name,Sequence_Number,Agency_Code,Respondent_ID,As_of_Year,Loan_Amount_000,State
"Two
lines",7,1,0012,2013,250, #N/A
plain,8,1,0012,2013,,"  MD, "
'''
PANEL = '''\
as_of_year,respondent_id,agency_code,respondent_name_ts,assets_000_panel,respondent_zip_code
2012,0012,1,"First
Bank, ""N"".",NaN,01234
2012,0013,1,Second Bank ,5.0,
2012,0014,x,Third,5,
'''


@pytest.fixture(scope="module")
def landed(spark):
    folder = tempfile.mkdtemp(dir="/tmp")
    os.makedirs(f"{folder}/loan_records.csv")
    for name, text in (("loan_records.csv/2012 [a].csv", LOANS_2012), ("loan_records.csv/2013.csv", LOANS_2013),
                       ("institutions.csv", PANEL)):
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    out = f"{folder}/out"
    loans = prepare.land_csv_files(spark, folder, out)
    return {row.sequence_number: row for row in loans.collect()}, out


def test_cells_keep_their_text_and_numbers_their_value(landed):
    first, second = landed[0][1], landed[0][2]
    assert (first.respondent_id, first.state, first.loan_amount_000) == ("0012", "Y", 100)
    assert (first.conforming_limit_000, first.county_name) == (417.5, 'Prince George, "PG"')
    assert first.received_at.astimezone(dt.timezone.utc) == dt.datetime(
        2013, 1, 15, 10, 22, 33, 123456, tzinfo=dt.timezone.utc)
    assert (second.state, second.loan_amount_000, second.conforming_limit_000) == ("NA  ", None, None)
    assert second.county_name == "\xe9t\xe9"


def test_columns_are_found_by_name_and_records_span_lines(landed):
    assert sorted(landed[0]) == [1, 2, 7, 8]
    seventh, eighth = landed[0][7], landed[0][8]
    assert (seventh.as_of_year, seventh.county_name, seventh.state) == (2013, "Two\nlines", None)
    assert (eighth.county_name, eighth.state, eighth.loan_amount_000) == ("plain", "MD, ", None)


def test_bad_lines_are_set_aside_with_what_could_not_be_read(spark, landed):
    aside = ingest.read_quarantine(spark, landed[1], "loan_records").collect()
    assert sorted(cell for row in aside for cell in row.unreadable_cells) == [
        "loan_amount_000=12.5", "record=2012,0012,1,6,,VA", "sequence_number=four"]
    assert len(aside) == 4


def test_the_panel_lands_by_the_same_rules(spark, landed):
    panel = ingest.read_landed(spark, landed[1], "institutions", ingest.INSTITUTIONS)
    rows = sorted((r.respondent_id, r.respondent_name_ts, r.assets_000_panel, r.respondent_zip_code)
                  for r in panel.collect())
    assert rows == [("0012", 'First\nBank, "N".', None, "01234"), ("0013", "Second Bank ", 5, None)]
    aside = ingest.read_quarantine(spark, landed[1], "institutions").collect()
    assert [row.unreadable_cells for row in aside] == [["agency_code=x"]]


def test_lines_are_not_sorted_to_find_the_headers(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text('x,y\n1,"2\n3"\n')
    plans, order_by = [], type(spark.range(0)).orderBy

    def noted(files, *columns):
        plans.append(files._jdf.queryExecution().executedPlan().toString())
        return order_by(files, *columns)

    monkeypatch.setattr(type(spark.range(0)), "orderBy", noted)
    groups = tables._csv_file_groups(spark, str(tmp_path))
    assert sorted(spans for _, spans in groups) == [False, True]
    assert len(plans) == 1 and "Sort" not in plans[0]


def test_an_empty_folder_lands_as_an_empty_table(spark):
    folder = tempfile.mkdtemp(dir="/tmp")
    for name in ("loan_records", "institutions"):
        with open(f"{folder}/{name}.csv", "w"):
            pass
    assert prepare.land_csv_files(spark, folder).count() == 0
