"""Streaming versions of the ledger jobs.

Exports land as Parquet files in a folder; each job reads them with the file stream source,
applies the batch job's rules and keeps its output table current. Progress lives in a
checkpoint folder, so a stopped job resumes where it stopped: the file source replays only
uncommitted files, repeated line ids are removed by a streaming deduplication whose state is
checkpointed with the rest, and every sink is either the exactly-once file sink or a versioned
table, which readers see whole before and after a batch, and which a repeated batch leaves as it was.

All jobs run with ``trigger(availableNow=True)``: they process what has arrived, in
``max_files_per_trigger``-sized batches, and stop; a scheduler starts them again later.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.codes import NO_CODE
from shelfcast.operators import cleaning as C
from shelfcast.operators import ranking as R
from shelfcast.operators.corrections import TXN_KEY, counted_versions, merge_versions, version_rows
from shelfcast.schema import CLEAN_LEDGER_NAMES, RAW_LEDGER_SCHEMA
from shelfcast.sources.versioned import VersionedTable


def ledger_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw ledger rows from the export files landing in ``landing_dir``, oldest files first."""
    return (spark.readStream.schema(RAW_LEDGER_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))


def _clean_once(raw: DataFrame) -> DataFrame:
    """Cleaned lines, each line_id once across the whole stream (state kept in the checkpoint)."""
    return C.clean_rows(raw).dropDuplicates(["line_id"])


def _run(writer, checkpoint_dir: str) -> None:
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _replacing(table: VersionedTable, derive: Callable[[DataFrame], DataFrame] = lambda state: state):
    """Writes what ``derive`` makes of each batch's whole state as the table's next version."""
    def write(state: DataFrame, epoch_id: int) -> None:
        state.persist()
        try:
            table.replace(derive(state))
        finally:
            state.unpersist()
    return write


def clean_ledger_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int = 1) -> DataFrame:
    """Appends each batch's cleaned lines to a Parquet ledger partitioned by store.

    The file sink commits each batch once through its own log, and the deduplication state
    makes every line_id appear at most once however often its rows arrive.
    """
    cleaned = _clean_once(ledger_stream(spark, landing_dir, max_files_per_trigger))
    _run(cleaned.writeStream.format("parquet").option("path", out_dir)
         .partitionBy("store_code").outputMode("append"), checkpoint_dir)
    # Without a schema, store codes in folder names such as 007 would read back as numbers.
    return spark.read.schema(cleaned.schema).parquet(out_dir).select(*CLEAN_LEDGER_NAMES)


def product_totals_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int = 1) -> DataFrame:
    """Per store and product: total quantity and lines, each line counted once."""
    cleaned = _clean_once(ledger_stream(spark, landing_dir, max_files_per_trigger))
    totals = (cleaned.where(F.col("product") != NO_CODE).groupBy("store_code", "product")
              .agg(F.sum("qty").alias("total_qty"), F.count(F.lit(1)).alias("lines")))
    table = VersionedTable(spark, out_dir)
    _run(totals.writeStream.outputMode("complete").foreachBatch(_replacing(table)), checkpoint_dir)
    return table.read()


def _active_from_last_sales(last: DataFrame, weeks: int = 4) -> DataFrame:
    anchors = last.groupBy("store_code").agg(F.max("last_sale_ts").alias("anchor_ts"))
    cutoff = F.col("anchor_ts") - F.expr(f"INTERVAL {7 * int(weeks)} DAYS")
    return (last.where(F.col("product") != NO_CODE).join(anchors, "store_code")
            .where(F.col("last_sale_ts") >= cutoff).select("store_code", "product", "last_sale_ts"))


def active_products_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int = 1) -> DataFrame:
    """Per store, the products sold in the four weeks up to its latest sale, after every batch.

    The streaming state is each product's last sale (uncoded lines included, as they move
    the anchor); each epoch derives the active list from it, so a product drops out when the
    anchor passes it and returns when a late line arrives.
    """
    cleaned = _clean_once(ledger_stream(spark, landing_dir, max_files_per_trigger))
    last = cleaned.groupBy("store_code", "product").agg(F.max("sale_ts").alias("last_sale_ts"))
    table = VersionedTable(spark, out_dir)
    _run(last.writeStream.outputMode("complete").foreachBatch(_replacing(table, _active_from_last_sales)), checkpoint_dir)
    return table.read()


def _top_from_daily(daily: DataFrame, k: int = 10, months: int = 6) -> DataFrame:
    anchors = daily.groupBy("store_code").agg(F.max("sale_ts").alias("anchor_ts"))
    cutoff = F.col("anchor_ts") - F.expr(f"INTERVAL {int(months)} MONTHS")
    window = daily.join(anchors, "store_code").where(F.col("sale_ts") >= cutoff)
    totals = (window.where(F.col("product") != NO_CODE).groupBy("store_code", "product")
              .agg(F.sum("qty").alias("total_qty")))
    top = R.top_k(totals, k).select("store_code", "product", "total_qty")
    names = daily.select("store_code", "product", "memo").distinct()
    return top.join(names, ["store_code", "product"]).select("store_code", "product", "total_qty",
                                                              "memo")


def top_products_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        k: int = 10, months: int = 6, max_files_per_trigger: int = 1) -> DataFrame:
    """Each store's trailing-six-month best sellers with their names, refreshed every batch.

    The state is quantity per (store, product, memo, sale time): far smaller than the lines,
    and enough to move the anchor and window and to list every name.
    """
    cleaned = _clean_once(ledger_stream(spark, landing_dir, max_files_per_trigger))
    daily = (cleaned.groupBy("store_code", "product", "memo", "sale_ts")
             .agg(F.sum("qty").alias("qty")))
    table = VersionedTable(spark, out_dir)
    _run(daily.writeStream.outputMode("complete").foreachBatch(
        _replacing(table, lambda state: _top_from_daily(state, k, months))), checkpoint_dir)
    return table.read()


def ledger_versions_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int = 1, buckets: int = 32) -> DataFrame:
    """Upserts every transaction line to its latest exported version, counting distinct versions.

    The table itself is the only state: each batch is merged into the buckets that its transaction lines fall in,
    and the rest of the table isn't read. Late or repeated rows never replace a newer version.
    """
    table = VersionedTable(spark, out_dir, buckets)

    def write(batch: DataFrame, epoch_id: int) -> None:
        table.upsert(version_rows(batch), TXN_KEY, merge_versions)

    _run(ledger_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(write), checkpoint_dir)
    return counted_versions(table.read())
