"""Small hand-built tables for the unit tests (all values are made up for the tests)."""

from __future__ import annotations

from lendscope.sources.schema import FILING_BATCHES, INSTITUTIONS, LOAN_RECORDS

MARKET_ROWS = [
    # year, respondent, agency, seq, state, county, amount, purpose, flag
    (2012, "A", 1, 1, "VA", "Fairfax", 100, "Purchase", "Y"),
    (2012, "A", 1, 2, "VA", "Fairfax", 200, "Refinance", "Y"),
    (2012, "B", 1, 1, "MD", "Howard", 300, "Refinance", "Y"),
    (2013, "A", 1, 1, "VA", "Fairfax", 150, "Purchase", "Y"),
    (2013, "B", 1, 1, "VA", "Loudoun", 250, "Purchase", "Y"),
    (2013, "B", 1, 2, "VA", "Loudoun", None, "Refinance", "Y"),
    (2014, "B", 1, 1, "VA", "Loudoun", 400, "Refinance", "Y"),
    (2014, "B", 1, 1, "VA", "Loudoun", 400, "Refinance", "Y"),
    (2014, "C", 2, 1, "MD", "Howard", 120, "Purchase", "Y"),
    (2014, "A", 1, 1, "DC", "District", 900, "Purchase", "N"),
    (2014, "A", 1, 2, None, None, 50, "Purchase", "Y"),
]


def market_loans(spark):
    """The market fixture as a loans table with every declared column (others null)."""
    names = LOAN_RECORDS.fieldNames()
    rows = []
    for i, (y, r, a, s, st, county, amt, purpose, flag) in enumerate(MARKET_ROWS):
        rec = dict.fromkeys(names)
        rec.update(as_of_year=y, respondent_id=r, agency_code=a, sequence_number=s,
                   batch_id=1, state=st, county_name=county, loan_amount_000=amt,
                   loan_purpose_description=purpose, conventional_conforming_flag=flag)
        rows.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(rows, LOAN_RECORDS)


def market_panel(spark):
    """Alpha and Beta for each of 2012-2014; lender C has no panel row."""
    rows = []
    for y in (2012, 2013, 2014):
        rows.append((y, "A", 1, "Alpha", None, None, None, None, None))
        rows.append((y, "B", 1, "Beta", None, None, None, None, None))
    return spark.createDataFrame(rows, INSTITUTIONS)


def values_frame(spark, values, name="value"):
    """A one-column numeric table with an id, for the outlier and summary rules."""
    return spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate(values)],
                                 f"id bigint, {name} double")


def table(spark, schema, rows):
    """Rows given as dictionaries, as a table with every column of ``schema`` (others null)."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], schema)


def loan(year, respondent, sequence, batch=1, **others):
    """One loan row of agency 1."""
    return {"as_of_year": year, "respondent_id": respondent, "agency_code": 1, "sequence_number": sequence,
            "batch_id": batch, "conventional_conforming_flag": "Y", **others}


def loans_table(spark, rows):
    return table(spark, LOAN_RECORDS, rows)


def batches_table(spark, rows):
    """Files given as (batch, year, respondent, submission, arrival)."""
    names = ("batch_id", "as_of_year", "respondent_id", "submission_no", "received_at")
    return table(spark, FILING_BATCHES, [{**dict(zip(names, row, strict=True)), "agency_code": 1} for row in rows])
