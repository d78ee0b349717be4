"""Cleaning rules of the sales ledger.

A raw export line is dropped when it is incomplete (quantity, price or amount missing or
NaN), when its memo mentions a credit (any case, also inside a word), or when its typed
date is not a valid date. Surviving lines get a parsed ``sale_ts`` and a ``product`` code.
Rows repeated by a file loaded twice share a ``line_id`` and are one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.codes import known_code, product_code
from shelfcast.functions.dates import parse_sale_ts
from shelfcast.operators.sizing import spread
from shelfcast.schema import CLEAN_LEDGER_NAMES, RAW_LEDGER_NAMES, require_names, CLEANING_REQUIRED

CREDIT_WORD = "credit"
REJECT_REASONS = ["incomplete", "credit", "bad_date"]


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def is_complete(cols: tuple[str, ...] = ("qty", "sales_price", "amount")) -> Column:
    """True when every listed number is present: neither null nor NaN."""
    out = None
    for c in cols:
        out = _present(c) if out is None else out & _present(c)
    return out


def mentions_credit(word: str = CREDIT_WORD) -> Column:
    """True when the lower-cased memo contains the word; false for a null memo."""
    return F.coalesce(F.lower(F.col("memo")).contains(word), F.lit(False))


def reject_reason() -> Column:
    """The first cleaning rule a line breaks, or null when it is kept."""
    return (F.when(~is_complete(), F.lit("incomplete"))
            .when(mentions_credit(), F.lit("credit"))
            .when(parse_sale_ts("date_text").isNull(), F.lit("bad_date")))


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per ``line_id``; rows sharing a line_id are copies of one export row.

    Copies are equal in every column, so whole-row ``distinct`` gives one row per line_id;
    it runs as a hash aggregation with a map-side pass, where a first-value-per-key
    aggregation over text columns would fall back to sorting.
    """
    return df.distinct()


def count_copies(df: DataFrame) -> DataFrame:
    """One row per ``line_id`` with its values and ``copies``, the number of rows it had."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def drop_incomplete(df: DataFrame) -> DataFrame:
    return df.where(is_complete())


def drop_credits(df: DataFrame, word: str = CREDIT_WORD) -> DataFrame:
    return df.where(~mentions_credit(word))


def with_sale_ts(df: DataFrame) -> DataFrame:
    return df.withColumn("sale_ts", parse_sale_ts("date_text"))


def drop_undated(df: DataFrame) -> DataFrame:
    """Lines with a valid typed date, with the parsed ``sale_ts`` appended."""
    return with_sale_ts(df).where(F.col("sale_ts").isNotNull())


def with_known_code(df: DataFrame) -> DataFrame:
    return df.withColumn("known_code", known_code("item"))


def with_product(df: DataFrame) -> DataFrame:
    return df.withColumn("product", product_code("item"))


def clean_rows(raw: DataFrame) -> DataFrame:
    """Every raw row that passes the rules, in the cleaned columns; repeats not yet removed.

    Filtering before removing repeats is equivalent (copies are identical) and keeps the
    deduplicating shuffle small.
    """
    require_names(raw, CLEANING_REQUIRED, "ledger")
    passed = drop_undated(drop_credits(drop_incomplete(raw)))
    cols = [c if c != "date_text" else "sale_ts" for c in raw.columns if c != "sale_ts"]
    out = with_product(passed.select(*cols))
    ordered = [c for c in CLEAN_LEDGER_NAMES if c in out.columns]
    extra = [c for c in out.columns if c not in ordered]
    return out.select(*ordered, *extra)


# The columns ranking and forecasting read from the cleaned ledger.
ANALYSIS_COLUMNS = ["line_id", "store_code", "sale_ts", "product", "memo", "qty"]


def clean_lines(raw: DataFrame, columns: list[str] | None = None, size: int = 0) -> DataFrame:
    """The cleaned ledger: one row per surviving ``line_id`` (unordered).

    With ``columns`` (which must include line_id) only those are kept, before repeats are
    removed: copies are identical, so the result is the same, while the scan reads and the
    shuffle carries only what the caller needs. ``size``, the number of raw rows if it is known,
    lets a large ledger be spread over more tasks.
    """
    rows = clean_rows(raw)
    if columns is not None:
        rows = rows.select(*columns)
    return distinct_lines(spread(rows, size, "line_id"))


def classify_lines(raw: DataFrame) -> DataFrame:
    """Each distinct line with ``reason`` (null when kept) and, for kept lines, sale_ts and product."""
    lines = distinct_lines(raw)
    return (lines.withColumn("reason", reject_reason())
            .withColumn("sale_ts", F.when(F.col("reason").isNull(), parse_sale_ts("date_text")))
            .withColumn("product", F.when(F.col("reason").isNull(), product_code("item"))))


REJECT_COLUMNS = ["line_id", "store_code", "export_file", "row_no", "reason", "date_text", "item",
                  "memo", "qty", "sales_price", "amount"]


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Each distinct line the cleaning drops, with the first rule it breaks."""
    lines = distinct_lines(raw.select(*[c for c in RAW_LEDGER_NAMES if c in raw.columns]))
    return (lines.withColumn("reason", reject_reason())
            .where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS))
