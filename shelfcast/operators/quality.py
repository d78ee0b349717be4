"""Per-export-file validation: rows, repeats, what each cleaning rule drops, and uncoded lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.codes import NO_CODE, product_code
from shelfcast.functions.dates import US_DATE
from shelfcast.operators.cleaning import count_copies, reject_reason


def quality_report(raw: DataFrame) -> DataFrame:
    """One row per (store_code, export_file) with row, line and per-rule counts.

    Lines are first collapsed by line_id (keeping their copy count), then each line falls in
    exactly one of incomplete, credit, bad_date or kept.
    """
    lines = count_copies(raw.select("line_id", "store_code", "export_file", "row_no", "date_text",
                                    "item", "memo", "qty", "sales_price", "amount"))
    tagged = lines.withColumn("reason", reject_reason())
    kept = F.col("reason").isNull()

    def n(cond):
        return F.count(F.when(cond, F.lit(1))).cast("bigint")

    return (tagged.groupBy("store_code", "export_file").agg(
        F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("lines"),
        n(F.col("reason") == "incomplete").alias("incomplete"),
        n(F.col("reason") == "credit").alias("credit"),
        n(F.col("reason") == "bad_date").alias("bad_date"),
        n(kept).alias("kept"),
        n(kept & (product_code("item") == NO_CODE)).alias("uncoded"),
        F.min("row_no").alias("first_row"), F.max("row_no").alias("last_row"))
        .select("store_code", "export_file", "rows", "lines",
                (F.col("rows") - F.col("lines")).alias("repeated"), "incomplete", "credit",
                "bad_date", "kept", "uncoded", "first_row", "last_row"))


def date_order_audit(raw: DataFrame) -> DataFrame:
    """Per export file, for how many lines only one order of day and month in a slash date can be right.

    An order is possible if it gives a valid date no later than the export. ``misdated`` counts the lines that were
    typed day first although the month-first date is valid too: cleaning puts those sales on that wrong date.
    """
    lines = raw.select("line_id", "store_code", "export_file", "exported_at", "date_text").distinct()
    slashed = lines.where(F.col("date_text").rlike(US_DATE)).withColumn("parts", F.split("date_text", "/").cast("array<int>"))

    def read(month: int, day: int) -> Column:
        zero = F.lit(0)
        return F.to_date(F.try_make_timestamp_ntz(F.get("parts", F.lit(2)), F.get("parts", F.lit(month)), F.get("parts", F.lit(day)), zero, zero, zero))

    def possible(date: str) -> Column:
        return F.coalesce(F.col(date) <= F.to_date("exported_at"), F.lit(False))

    read_both = slashed.withColumns({"m": read(0, 1), "d": read(1, 0)}).withColumns({"m_fits": possible("m"), "d_fits": possible("d")})
    only_day = F.col("d_fits") & ~F.col("m_fits")
    return read_both.where("m_fits OR d_fits").groupBy("store_code", "export_file").agg(
        F.count_if(F.col("m_fits") & ~F.col("d_fits")).alias("month_first"), F.count_if(only_day).alias("day_first"),
        F.count_if(F.col("m_fits") & F.col("d_fits")).alias("undecided"), F.count_if(only_day & F.col("m").isNotNull()).alias("misdated"),
    ).withColumn("looks_day_first", F.col("day_first") > F.col("month_first"))
