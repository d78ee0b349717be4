"""Reports on the ledger beside the forecast: baskets, restated months, past requests, names, dates and stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import baskets, corrections, names, quality, replay, stock
from shelfcast.operators import cleaning as C
from shelfcast.operators.serving import resolved_requests
from shelfcast.plans.cleaning import analysis_ledger, cleaned
from shelfcast.session import ensure_checkpoint_dir
from shelfcast.sources.ledger import load_ledger
from shelfcast.sources.tables import read_table


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products a store's customers buy together, and how much more often than chance."""
    return baskets.bought_together(C.clean_rows(load_ledger(spark, data_dir)))


def restated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales as first exported beside the totals after corrections."""
    return corrections.restated_sales(load_ledger(spark, data_dir))


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each past forecast request could know of its store's ledger, and what was still missing."""
    requests = resolved_requests(read_table(spark, data_dir, "forecast_requests"), read_table(spark, data_dir, "stores"))
    lines = cleaned(spark, data_dir, ["line_id", "store_code", "product", "sale_ts", "exported_at"])
    return replay.replay_requests(requests, lines)


def standard_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One standard name for the ways each product's name was typed, different goods under one code apart."""
    ensure_checkpoint_dir(spark)
    return names.standard_names(cleaned(spark, data_dir, ["line_id", "product", "memo"]))


def audit_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files whose dates look typed day first, and the sales that cleaning therefore misdates."""
    return quality.date_order_audit(load_ledger(spark, data_dir))


def suspected_stockouts(spark: SparkSession, data_dir: str, max_chance: float = 0.001) -> DataFrame:
    """When a product probably ran out in a store, and how much it would have sold."""
    return stock.suspected_stockouts(analysis_ledger(spark, data_dir), max_chance)


def assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that other stores of the chain sell and this one doesn't, with what it could expect to sell."""
    ensure_checkpoint_dir(spark)
    return stock.assortment_gaps(analysis_ledger(spark, data_dir))
