"""Best-seller jobs: anchors, trailing windows, totals, rankings and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import ranking as R
from shelfcast.plans.cleaning import analysis_ledger, cleaned_rows
from shelfcast.sources.ledger import ledger_from_table as typed_ledger
from shelfcast.sources.tables import read_table


def anchor_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's latest sale (all cleaned lines) and its number of cleaned lines."""
    return R.anchor_dates(analysis_ledger(spark, data_dir))


def trailing_six_months(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = analysis_ledger(spark, data_dir)
    window = R.trailing_months(clean, R.store_anchors(cleaned_rows(spark, data_dir)), 6)
    return window.select("line_id", "store_code", "sale_ts", "product", "memo", "qty")


def quantity_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.quantity_by_product(analysis_ledger(spark, data_dir))


def top_k_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    clean = analysis_ledger(spark, data_dir)
    window = R.trailing_months(clean, R.store_anchors(cleaned_rows(spark, data_dir)), 6)
    return R.top_k(R.quantity_by_product(window), k).select("store_code", "rank", "product",
                                                            "total_qty")


def product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_names(analysis_ledger(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, k: int = 10, months: int = 6) -> DataFrame:
    """Per store, the ``k`` best sellers of the trailing months, one row per name each carries."""
    anchors = R.store_anchors(cleaned_rows(spark, data_dir))
    return R.best_sellers(analysis_ledger(spark, data_dir), k, months, anchors=anchors).select(
        "store_code", "product", "total_qty", "memo")


def chain_top_products(spark: SparkSession, data_dir: str, k: int = 10, months: int = 6) -> DataFrame:
    """The ``k`` best sellers of all stores pooled as one ledger, with every name."""
    pooled = analysis_ledger(spark, data_dir).withColumn("_chain", F.lit(1))
    top = R.best_sellers(pooled, k, months, group_cols=("_chain",))
    return top.select("product", "total_qty", "memo")


def ledger_from_table(spark: SparkSession, data_dir: str, key: str = "sku") -> DataFrame:
    """The typed SKU table accepted as a ledger keyed on ``key``; undated lines dropped."""
    return typed_ledger(read_table(spark, data_dir, "sku_lines"), key=key).select(
        "line_id", "store_code", "sale_ts", key, "memo", "qty")


def top_products_by_sku(spark: SparkSession, data_dir: str, k: int = 10, months: int = 6) -> DataFrame:
    ledger = ledger_from_table(spark, data_dir)
    return R.best_sellers(ledger, k, months, key="sku").select("store_code", "sku", "total_qty",
                                                               "memo")


def product_memo_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.memo_variants(R.product_names(analysis_ledger(spark, data_dir)))


def approx_monthly_product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_monthly_products(analysis_ledger(spark, data_dir))


def store_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly quantity and line count per store and product, weeks starting on Monday."""
    return R.weekly_sales(analysis_ledger(spark, data_dir))
