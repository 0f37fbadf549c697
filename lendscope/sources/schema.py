"""Declared column types and keys of the three input tables.

Columns follow the disclosure layout in lower case. Hand-typed measures stay
text here; ``lendscope.functions.numeric`` turns them into numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOAN_RECORDS = T.StructType([
    T.StructField("as_of_year", T.IntegerType()),
    T.StructField("respondent_id", T.StringType()),
    T.StructField("agency_code", T.IntegerType()),
    T.StructField("sequence_number", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("state", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("county_code", T.StringType()),
    T.StructField("county_name", T.StringType()),
    T.StructField("census_tract_number", T.StringType()),
    T.StructField("msa_md", T.StringType()),
    T.StructField("msa_md_description", T.StringType()),
    T.StructField("agency_code_description", T.StringType()),
    T.StructField("loan_purpose_description", T.StringType()),
    T.StructField("loan_type_description", T.StringType()),
    T.StructField("lien_status_description", T.StringType()),
    T.StructField("loan_amount_000", T.LongType()),
    T.StructField("applicant_income_000", T.StringType()),
    T.StructField("ffiec_median_family_income", T.StringType()),
    T.StructField("number_of_owner_occupied_units", T.StringType()),
    T.StructField("tract_to_msa_md_income_pct", T.StringType()),
    T.StructField("conforming_limit_000", T.DoubleType()),
    T.StructField("conventional_status", T.StringType()),
    T.StructField("conforming_status", T.StringType()),
    T.StructField("conventional_conforming_flag", T.StringType()),
])

INSTITUTIONS = T.StructType([
    T.StructField("as_of_year", T.IntegerType()),
    T.StructField("respondent_id", T.StringType()),
    T.StructField("agency_code", T.IntegerType()),
    T.StructField("respondent_name_ts", T.StringType()),
    T.StructField("respondent_city_ts", T.StringType()),
    T.StructField("respondent_state_ts", T.StringType()),
    T.StructField("respondent_zip_code", T.StringType()),
    T.StructField("parent_name_ts", T.StringType()),
    T.StructField("assets_000_panel", T.LongType()),
])

FILING_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("as_of_year", T.IntegerType()),
    T.StructField("respondent_id", T.StringType()),
    T.StructField("agency_code", T.IntegerType()),
    T.StructField("submission_no", T.IntegerType()),
    T.StructField("file_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("declared_rows", T.LongType()),
    T.StructField("checksum", T.StringType()),
    T.StructField("transmittal_note", T.StringType()),
])

SCHEMAS = {
    "loan_records": LOAN_RECORDS,
    "institutions": INSTITUTIONS,
    "filing_batches": FILING_BATCHES,
}

# A filing (one lender's register for one year) and the lender-panel key.
FILING_KEY = ["as_of_year", "respondent_id", "agency_code"]
# The record key of a loan register line; it is not unique.
LOAN_KEY = FILING_KEY + ["sequence_number"]
# Record key plus the file a line came in, the identity used by row-level outputs.
LOAN_ROW_ID = LOAN_KEY + ["batch_id"]

LOAN_COLUMNS = LOAN_RECORDS.fieldNames()
# Panel columns other than the key, in panel order.
PANEL_COLUMNS = [c for c in INSTITUTIONS.fieldNames() if c not in FILING_KEY]

# The four measures lenders type by hand and that arrive as text.
TYPED_MEASURES = [
    "applicant_income_000",
    "ffiec_median_family_income",
    "number_of_owner_occupied_units",
    "tract_to_msa_md_income_pct",
]

# Labels of the ten loan-size classes, lowest amounts first.
LOAN_SIZE_LABELS = [
    "Small", "Very_Low", "Low", "medium", "Average",
    "Above_Average", "High_1", "High_2", "High_3", "Very_High",
]
