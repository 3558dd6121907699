"""Column names, types and fixed vocabularies of the loan data."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw loan extract: 24 columns in export order.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("loan_id", T.LongType()),
    ("customer_id", T.StringType()),
    ("emp_title", T.StringType()),
    ("emp_length", T.StringType()),
    ("home_ownership", T.StringType()),
    ("annual_inc", T.DoubleType()),
    ("annual_inc_joint", T.DoubleType()),
    ("verification_status", T.StringType()),
    ("zip_code", T.StringType()),
    ("addr_state", T.StringType()),
    ("avg_cur_bal", T.DoubleType()),
    ("tot_cur_bal", T.DoubleType()),
    ("loan_status", T.StringType()),
    ("loan_amount", T.DoubleType()),
    ("state", T.StringType()),
    ("funded_amount", T.DoubleType()),
    ("term", T.StringType()),
    ("int_rate", T.DoubleType()),
    ("grade", T.LongType()),
    ("issue_date", T.StringType()),
    ("pymnt_plan", T.BooleanType()),
    ("type", T.StringType()),
    ("purpose", T.StringType()),
    ("description", T.StringType()),
]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_COLUMNS = [n for n, _ in RAW_FIELDS]
KEY = "loan_id"

# Message payloads use the Title Case export names ("Loan Id", "Emp Title", ...).
def title_name(column: str) -> str:
    return " ".join(part.capitalize() for part in column.split("_"))


MESSAGE_NAMES = {c: title_name(c) for c in RAW_COLUMNS}

DOUBLE_COLUMNS = [n for n, t in RAW_FIELDS if isinstance(t, T.DoubleType)]
TEXT_COLUMNS = [n for n, t in RAW_FIELDS if isinstance(t, T.StringType)]
NUMERIC_PROFILE_COLUMNS = DOUBLE_COLUMNS + ["grade"]

# Right-skewed money columns damped with ln(1+x) during cleaning.
CLEAN_LOG_COLUMNS = ["annual_inc", "annual_inc_joint", "avg_cur_bal", "tot_cur_bal"]
# Amount columns normalized with ln(1+x) at the end of the transform stage.
TRANSFORM_LOG_COLUMNS = ["loan_amount", "funded_amount", "installment_per_month"]

# Letter grades: upper bounds (inclusive) of sub-grades for A..F; above 30 is G.
GRADE_BOUNDS = [5, 10, 15, 20, 25, 30]
GRADE_LETTERS = ["A", "B", "C", "D", "E", "F", "G"]
MAX_GRADE = 35

# Categorical sources turned into indicator columns.
ONE_HOT_SOURCES = ["home_ownership", "verification_status", "purpose", "type", "loan_status"]

# Indicator levels of the serving table (the first level of each source is
# implied by all-false indicators). Streamed rows get exactly these columns.
SERVING_LEVELS: dict[str, list[str]] = {
    "home_ownership": ["other", "own", "rent"],
    "verification_status": ["source_verified", "verified"],
    "purpose": [
        "credit_card", "debt_consolidation", "home_improvement", "house",
        "major_purchase", "medical", "moving", "other", "renewable_energy",
        "small_business", "vacation", "wedding",
    ],
    "type": ["individual", "joint"],
    "loan_status": [
        "current", "default", "fully_paid", "in_grace_period",
        "late_16_30_days", "late_31_120_days",
    ],
}
SERVING_INDICATORS = [f"{src}_{lvl}" for src, lvls in SERVING_LEVELS.items() for lvl in lvls]

CLEAN_FIELDS: list[tuple[str, T.DataType]] = [
    (n, {"emp_length": T.IntegerType(), "term": T.IntegerType(), "issue_date": T.DateType()}.get(n, t))
    for n, t in RAW_FIELDS
]
CLEAN_COLUMNS = [n for n, _ in CLEAN_FIELDS]

# Columns of the serving table, in order.
SERVING_BASE_COLUMNS = [
    "loan_id", "customer_id", "emp_title", "emp_length", "annual_inc", "annual_inc_joint",
    "zip_code", "addr_state", "avg_cur_bal", "tot_cur_bal", "loan_amount", "state",
    "funded_amount", "term", "int_rate", "grade", "issue_date", "pymnt_plan", "description",
    "month_number", "salary_can_cover", "letter_grade", "installment_per_month",
    "addr_state_encoded", "state_encoded", "letter_grade_encoded",
]
SERVING_COLUMNS = SERVING_BASE_COLUMNS + SERVING_INDICATORS

# Columns label-encoded in ascending value order by the transform stage.
LABEL_CODED_COLUMNS = ["addr_state", "state", "letter_grade"]

LOOKUP_SCHEMA = T.StructType([
    T.StructField("column", T.StringType(), False),
    T.StructField("original", T.StringType(), True),
    T.StructField("imputed", T.StringType(), False),
])
