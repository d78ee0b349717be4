"""Column names and types of the tables the engine reads and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The raw ledger as exported by the stores, one row per export row.
RAW_LEDGER_COLUMNS: list[tuple[str, T.DataType]] = [
    ("line_id", T.LongType()),
    ("store_code", T.StringType()),
    ("export_file", T.StringType()),
    ("exported_at", T.TimestampNTZType()),
    ("row_no", T.IntegerType()),
    ("txn_type", T.StringType()),
    ("txn_num", T.StringType()),
    ("txn_line", T.IntegerType()),
    ("date_text", T.StringType()),
    ("customer", T.StringType()),
    ("item", T.StringType()),
    ("memo", T.StringType()),
    ("qty", T.DoubleType()),
    ("sales_price", T.DoubleType()),
    ("amount", T.DoubleType()),
]
RAW_LEDGER_NAMES = [n for n, _ in RAW_LEDGER_COLUMNS]
RAW_LEDGER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_LEDGER_COLUMNS])

# Columns the cleaning rules cannot run without.
CLEANING_REQUIRED = ["date_text", "item", "memo", "qty", "sales_price", "amount"]

# The cleaned ledger: date_text is replaced by sale_ts and a product code is appended.
CLEAN_LEDGER_NAMES = [
    "line_id", "store_code", "export_file", "exported_at", "row_no", "txn_type", "txn_num",
    "txn_line", "sale_ts", "customer", "item", "memo", "qty", "sales_price", "amount", "product",
]

# The forecast as written to and read back from files.
FORECAST_SCHEMA = T.StructType([
    T.StructField("store_code", T.StringType(), True),
    T.StructField("forecast_date", T.DateType(), True),
    T.StructField("product", T.StringType(), True),
    T.StructField("product_name", T.StringType(), True),
    T.StructField("predicted_qty", T.LongType(), True),
])

STORES_COLUMNS: list[tuple[str, T.DataType]] = [
    ("store_code", T.StringType()),
    ("store_name", T.StringType()),
    ("city", T.StringType()),
    ("is_default", T.BooleanType()),
    ("opened_on", T.DateType()),
]

REQUEST_COLUMNS: list[tuple[str, T.DataType]] = [
    ("request_id", T.LongType()),
    ("submitted_at", T.TimestampNTZType()),
    ("option", T.StringType()),
    ("start_date", T.StringType()),
    ("end_date", T.StringType()),
]


class SchemaError(ValueError):
    """A table lacks a column the job needs, or holds it with another type."""


def require_columns(df: DataFrame, columns: list[tuple[str, T.DataType]], table: str) -> None:
    """Fail with a clear message when a required column is missing or mistyped."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [n for n, _ in columns if n not in fields]
    if missing:
        raise SchemaError(f"{table}: missing required column(s) {', '.join(missing)}")
    wrong = [f"{n} is {fields[n].simpleString()}, expected {t.simpleString()}"
             for n, t in columns if fields[n] != t]
    if wrong:
        raise SchemaError(f"{table}: wrong column type(s): {'; '.join(wrong)}")


def require_names(df: DataFrame, names: list[str], table: str) -> None:
    """Fail with a clear message when a required column is missing."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise SchemaError(f"{table}: missing required column(s) {', '.join(missing)}")
