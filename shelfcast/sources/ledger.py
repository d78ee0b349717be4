"""Ledger sources: the raw export table, headed CSV exports and already-typed sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.missing import null_missing_tokens, null_nan
from shelfcast.schema import (CLEANING_REQUIRED, RAW_LEDGER_COLUMNS, RAW_LEDGER_NAMES,
                              SchemaError, require_columns, require_names)
from shelfcast.sources.tables import read_table

TEXT_COLUMNS = ["date_text", "customer", "item", "memo"]
# Headers of the point-of-sale export and the columns they stand for.
EXPORT_HEADERS = {"Date": "date_text", "Item": "item", "Memo": "memo", "Qty": "qty", "Sales Price": "sales_price",
                  "Amount": "amount"}
NUMBER_COLUMNS = ["qty", "sales_price", "amount"]
# Fields between commas, each either quoted, with quotes doubled inside, or not starting with a quote.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r][^,\r]*+|)'
WHOLE_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\r?\z"


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ledger table of a data folder, checked against its declared schema."""
    df = read_table(spark, data_dir, "ledger_lines")
    require_columns(df, RAW_LEDGER_COLUMNS, "ledger_lines")
    return df


def check_cleanable(df: DataFrame) -> DataFrame:
    """Fail clearly when a column the cleaning rules read is missing."""
    require_names(df, CLEANING_REQUIRED, "ledger")
    return df


def read_raw_ledger(df: DataFrame) -> DataFrame:
    """Raw ledger with export-style missing tokens and NaN turned into null.

    Text columns equal to a missing token (exactly) become null; NaN quantities, prices and
    amounts become null. Every row is kept, repeats included.
    """
    require_columns(df, RAW_LEDGER_COLUMNS, "ledger_lines")
    exprs = []
    for name in RAW_LEDGER_NAMES:
        if name in TEXT_COLUMNS:
            exprs.append(null_missing_tokens(name).alias(name))
        elif name in NUMBER_COLUMNS:
            exprs.append(null_nan(name).alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)


def _export_rows(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    return (spark.read.option("header", True).option("escape", '"')
            .option("multiLine", multi_line).option("mode", "PERMISSIVE").csv(path))


def read_export_headers(spark: SparkSession, path: str) -> list[str]:
    """The headers of an export file, in its order."""
    return _export_rows(spark, path, multi_line=True).columns


def has_broken_lines(spark: SparkSession, path: str) -> bool:
    """Whether any line of a CSV file, or of a folder's, may not be a whole record, such as one with a quoted line break."""
    return not spark.read.option("lineSep", "\n").text(path).where(~F.col("value").rlike(WHOLE_RECORD)).isEmpty()


def read_ledger_csv(spark: SparkSession, path: str, multi_line: bool = False, store: str | None = None) -> DataFrame:
    """A headed CSV ledger export in the raw ledger's columns, followed by any others it has, as text.

    The headers of the point-of-sale export (``EXPORT_HEADERS``) are accepted for ours. ``store`` names the
    store of a file that has no store column. A file without line ids gets one per row, so equal sales
    lines stay separate.

    Every field is read as text, missing tokens become null, and numbers are cast with
    ``try_cast`` so unreadable numbers become null rather than failing the job. ``multi_line``
    allows quoted fields with line breaks, at the price of one task per file.
    """
    raw = _export_rows(spark, path, multi_line)
    absent = [f"{old} ({new})" for old, new in EXPORT_HEADERS.items() if not {old, new} & set(raw.columns)]
    if absent:
        raise SchemaError(f"ledger file {path}: missing required header(s) {', '.join(absent)}")
    raw = raw.withColumnsRenamed({old: new for old, new in EXPORT_HEADERS.items() if new not in raw.columns})
    exprs = []
    for name, dtype in RAW_LEDGER_COLUMNS:
        if name == "store_code" and store is not None:
            exprs.append(F.lit(store).alias(name))
            continue
        if name not in raw.columns and name == "line_id":
            exprs.append(F.monotonically_increasing_id().alias(name))
            continue
        if name not in raw.columns:
            exprs.append(F.lit(None).cast(dtype).alias(name))
            continue
        text = null_missing_tokens(name)
        if isinstance(dtype, T.StringType):
            exprs.append(text.alias(name))
        elif isinstance(dtype, T.DoubleType):
            exprs.append(null_nan(text.try_cast(dtype)).alias(name))
        else:
            exprs.append(text.try_cast(dtype).alias(name))
    known = {*RAW_LEDGER_NAMES, "product"}
    return raw.select(*exprs, *[null_missing_tokens(c).alias(c) for c in raw.columns if c not in known])


def ledger_from_table(df: DataFrame, key: str = "sku", ts: str = "sale_ts") -> DataFrame:
    """An already-typed sales table accepted as a ledger keyed on ``key``.

    The product key keeps its own type (nulls included). A text date column is parsed by
    the sale-date rules; lines without a date are dropped; NaN quantities become null.
    Other columns pass through with their names.
    """
    from shelfcast.functions.dates import parse_sale_ts

    require_names(df, ["line_id", "store_code", ts, key, "qty"], "sales table")
    dtype = df.schema[ts].dataType
    if isinstance(dtype, T.StringType):
        sale_ts = parse_sale_ts(ts)
    elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        sale_ts = F.col(ts).cast("timestamp_ntz")
    else:
        raise SchemaError(f"sales table: {ts} is {dtype.simpleString()}, expected a date or text")
    out = df.withColumn(ts, sale_ts).withColumn("qty", null_nan(F.col("qty").cast("double")))
    return out.where(F.col(ts).isNotNull())
