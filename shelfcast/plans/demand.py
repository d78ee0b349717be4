"""Weekly demand jobs: forecasts and ranges for the next four weeks, and how good they were."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import demand as D
from shelfcast.operators.features import active_products
from shelfcast.operators.ranking import store_anchors, with_anchor
from shelfcast.plans.cleaning import analysis_ledger
from shelfcast.plans.forecast import next_weeks_calendar
from shelfcast.session import ensure_checkpoint_dir


def series_of(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The weekly series of a cleaned ledger's active products, and the next four Mondays of each store."""
    ensure_checkpoint_dir(clean.sparkSession)
    anchors = store_anchors(clean)
    series = D.weekly_series(clean, anchors, active_products(clean, anchors))
    return series.checkpoint(), next_weeks_calendar(anchors).select("store_code", "forecast_date")


def demand_of(clean: DataFrame) -> DataFrame:
    """Weekly demand forecast of any cleaned ledger with store_code, product, sale_ts and qty."""
    series, calendar = series_of(clean)
    return calendar.join(D.weekly_demand(series), "store_code").select(
        "store_code", "forecast_date", "product", "predicted_qty", "recent_qty")


def ranges_of(clean: DataFrame, level: float = 0.8) -> DataFrame:
    """Ranges of weekly demand from any cleaned ledger, as :func:`demand_of` takes it."""
    series, calendar = series_of(clean)
    return calendar.join(D.demand_ranges(series, level), "store_code").select(
        "store_code", "forecast_date", "product", "low_qty", "high_qty")


def forecast_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each active product a store will sell in each of the next four weeks, beside its recent weekly average."""
    return demand_of(analysis_ledger(spark, data_dir))


def weekly_demand_ranges(spark: SparkSession, data_dir: str, level: float = 0.8) -> DataFrame:
    """Between which quantities each active product's sales in each of the next four weeks will probably lie."""
    return ranges_of(analysis_ledger(spark, data_dir), level)


def weekly_demand_backtest(spark: SparkSession, data_dir: str, level: float = 0.8) -> DataFrame:
    """Forecasts and ranges made without each store's last four whole weeks, measured on those weeks.

    Per store: the mean absolute and root mean squared error of the forecast and of the recent average, and the
    share of weekly totals that the ranges held, over all products and over those sold in most weeks.
    """
    clean = analysis_ledger(spark, data_dir)
    cut = F.date_sub(D.monday(F.date_add(F.to_date("anchor_ts"), 1)), 7 * D.HELD_OUT)
    before = with_anchor(clean, store_anchors(clean)).where(F.to_date("sale_ts") < cut).drop("anchor_ts")
    series, calendar = series_of(before)
    made = (D.weekly_demand(series).join(D.demand_ranges(series, level), ["store_code", "product"])
            .join(series.select("store_code", "product", D.sells_often(F.col("totals")).alias("often")), ["store_code", "product"]))
    return D.demand_report(calendar.join(made, "store_code"), D.weekly_totals(clean))
