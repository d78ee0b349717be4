"""Ledger cleaning jobs: from raw weekly exports to a dated, product-coded ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.codes import known_code as known_code_expr
from shelfcast.functions.dates import parse_sale_ts
from shelfcast.operators import cleaning as C
from shelfcast.operators.corrections import TXN_KEY, counted_versions, latest_versions, merge_versions, version_rows
from shelfcast.operators.ordering import number_within
from shelfcast.operators.quality import quality_report
from shelfcast.schema import RAW_LEDGER_NAMES
from shelfcast.sources import ledger as L
from shelfcast.sources.files import write_clean_ledger, write_rejects
from shelfcast.sources.versioned import VersionedTable


def read_raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ledger with missing tokens and NaN as null; every row kept."""
    return L.read_raw_ledger(L.load_ledger(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Each ledger line once, in ``columns`` (default: all), which are all that is read and shuffled."""
    lines = L.load_ledger(spark, data_dir)
    return C.distinct_lines(lines.select(*columns) if columns else lines)


def parse_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line's typed date and its parsed ``sale_ts`` (null when not a valid date)."""
    return _lines(spark, data_dir, "line_id", "date_text").select("line_id", "date_text",
                                          parse_sale_ts("date_text").alias("sale_ts"))


def drop_incomplete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_incomplete(_lines(spark, data_dir)).select(*RAW_LEDGER_NAMES)


def drop_credit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_credits(_lines(spark, data_dir)).select(*RAW_LEDGER_NAMES)


def drop_undated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_undated(_lines(spark, data_dir)).select(*RAW_LEDGER_NAMES, "sale_ts")


def match_known_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir, "line_id", "item").select("line_id", "item",
                                          known_code_expr("item").alias("known_code"))


def extract_product_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.with_product(_lines(spark, data_dir, "line_id", "item")).select("line_id", "item", "product")


def cleaned(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The cleaned ledger of a data folder, unordered, optionally narrowed to ``columns``."""
    ledger = L.check_cleanable(L.load_ledger(spark, data_dir))
    return C.clean_lines(ledger, columns, size=ledger.count())


def cleaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows before repeats are removed: enough for maxima such as a product's last sale."""
    return C.clean_rows(L.check_cleanable(L.load_ledger(spark, data_dir))).select(
        "store_code", "product", "sale_ts", "qty")


def analysis_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned ledger in the columns ranking and forecasting read."""
    return cleaned(spark, data_dir, C.ANALYSIS_COLUMNS)


def clean_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 quarantine_dir: str | None = None) -> DataFrame:
    """The cleaned ledger ordered by (sale_ts, line_id).

    With ``out_dir`` it is also written as headed CSV, one folder per store, replacing that of every store
    in the ledger, also where no line is left; with ``quarantine_dir`` the dropped lines are written beside it.
    """
    clean = cleaned(spark, data_dir)
    if out_dir is not None:
        write_clean_ledger(clean, out_dir, stores=L.load_ledger(spark, data_dir))
    if quarantine_dir is not None:
        write_rejects(C.rejected_lines(L.load_ledger(spark, data_dir)), quarantine_dir)
    return clean.orderBy("sale_ts", "line_id")


def sort_ledger_chronologically(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, ``seq`` numbers the cleaned lines from the oldest sale, ties by line_id."""
    clean = cleaned(spark, data_dir).select("line_id", "store_code", "sale_ts")
    return number_within(clean, ["store_code"], ["sale_ts", "line_id"], name="seq")


def dedupe_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per export row (``line_id``) with the number of times it was loaded."""
    return C.count_copies(L.load_ledger(spark, data_dir).select(*RAW_LEDGER_NAMES))


def merge_ledger_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction line's latest exported version and how many versions it had."""
    return latest_versions(L.load_ledger(spark, data_dir))


def ledger_rejects(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Lines the cleaning drops, each with the first rule it breaks."""
    rejects = C.rejected_lines(L.load_ledger(spark, data_dir))
    if quarantine_dir is not None:
        write_rejects(rejects, quarantine_dir)
    return rejects


def ledger_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and export file: rows, repeats, drops per rule, kept and uncoded lines."""
    return quality_report(L.load_ledger(spark, data_dir))


def read_corrected_ledger(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest version of a corrections table, or None when there is none yet."""
    merged = VersionedTable(spark, table_dir).read()
    return None if merged is None else counted_versions(merged)


def upsert_ledger_corrections(spark: SparkSession, batch: DataFrame, table_dir: str, buckets: int = 32) -> DataFrame | None:
    """Upserts ledger rows into the table at ``table_dir`` keyed on the transaction line.

    Only the buckets of the batch's lines are rewritten, and readers see the old table until all are. An older or
    repeated version changes nothing but, for a new line id, the version count.
    """
    VersionedTable(spark, table_dir, buckets).upsert(version_rows(batch), TXN_KEY, merge_versions)
    return read_corrected_ledger(spark, table_dir)


def clean_ledger_files(spark: SparkSession, path: str, out_dir: str | None = None,
                       quarantine_dir: str | None = None, multi_line: bool = False, store: str | None = None) -> DataFrame:
    """Cleans headed CSV exports read from ``path`` (a file, folder or glob), like :func:`clean_ledger`.

    Missing-value tokens read as null. Each file must have the dated, coded and priced columns; ``store``
    names the store of a file without one, and lines without an id are never merged.
    """
    raw = L.read_ledger_csv(spark, path, multi_line=multi_line, store=store)
    clean = C.clean_lines(raw)
    if out_dir is not None:
        write_clean_ledger(clean, out_dir, stores=raw)
    if quarantine_dir is not None:
        write_rejects(C.rejected_lines(raw), quarantine_dir)
    return clean.orderBy("sale_ts", "line_id")
