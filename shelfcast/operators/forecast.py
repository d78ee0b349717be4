"""Second half of the forecast: candidates, frozen profiles, the Monday grid, cap and rounding.

The forecast is two-stage. A classifier scores every active line's probability of selling
(``sell_prob``); lines scoring strictly above a threshold whose rolling mean is strictly
above one are the candidates. Each candidate product is forecast for every Monday of the
range from its most probable line's features (frozen over the range; only the Monday's week
and month move), and the estimate is capped at 1.5 times the product's largest line, then
rounded up. The output is a typical line quantity for that Monday, not a weekly total.

Every function here takes scores as plain columns, so the same rules serve fitted models
and any other scorer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import iso_week, month_of, parse_date
from shelfcast.operators.features import first_product_name, historical_max
from shelfcast.operators.ordering import number_within
from shelfcast.operators.sizing import measured

SELL_THRESHOLD = 0.7
MIN_ROLLING_MEAN = 1.0
CAP_FACTOR = 1.5


def flag_likely_sales(scored: DataFrame, threshold: float = SELL_THRESHOLD) -> DataFrame:
    """``will_sell`` is 1 when ``sell_prob`` is strictly above the threshold."""
    return scored.withColumn("will_sell", (F.col("sell_prob") > F.lit(threshold)).cast("int"))


def is_candidate(threshold: float = SELL_THRESHOLD, min_avg: float = MIN_ROLLING_MEAN,
                 min_recency_weeks: float | None = None) -> Column:
    """Both tests strict, on the line itself. ``min_recency_weeks`` is an optional extra rule."""
    cond = (F.col("sell_prob") > F.lit(threshold)) & (F.col("qty_avg_4") > F.lit(min_avg))
    if min_recency_weeks is not None:
        cond = cond & (F.col("days_since_last_sale") / F.lit(7.0) > F.lit(min_recency_weeks))
    return cond


def filter_candidates(scored: DataFrame, threshold: float = SELL_THRESHOLD,
                      min_avg: float = MIN_ROLLING_MEAN,
                      min_recency_weeks: float | None = None) -> DataFrame:
    """The candidate lines: stage two's training lines."""
    return scored.where(is_candidate(threshold, min_avg, min_recency_weeks))


def rank_candidates(candidates: DataFrame, key: str = "product") -> DataFrame:
    """Per store, ``position`` 1, 2, ... by sell_prob descending, then sale_ts, then line_id."""
    base = candidates.select("line_id", "store_code", key, "sell_prob", "sale_ts")
    ranked = number_within(base, ["store_code"],
                           [F.desc("sell_prob"), F.asc("sale_ts"), F.asc("line_id")],
                           name="position")
    return ranked.select("line_id", "store_code", key, "sell_prob", "position")


def best_candidate_line(candidates: DataFrame, key: str = "product") -> DataFrame:
    """Per candidate product, its most probable line (earliest, then smallest id on ties).

    A partial min_by aggregation: no product's lines are gathered in one place.
    """
    line = F.struct(F.col("line_id").alias("best_line_id"), "product_idx",
                    "days_since_last_sale", "qty_avg_4", "sell_prob")
    order = F.struct((-F.col("sell_prob")).alias("p"), "sale_ts", "line_id")
    return (candidates.groupBy("store_code", key).agg(F.min_by(line, order).alias("b"))
            .select("store_code", key, "b.*"))


def candidate_products(candidates: DataFrame, key: str = "product") -> DataFrame:
    return candidates.groupBy("store_code", key).agg(F.count(F.lit(1)).alias("candidate_lines"))


def mondays(start: Column, end: Column) -> Column:
    """Array of the Mondays from ``start`` to ``end`` (dates), both included; empty if none."""
    first = F.next_day(F.date_sub(start, 1), "Mon")
    return F.when(start.isNotNull() & end.isNotNull() & (first <= end),
                  F.sequence(first, end, F.expr("INTERVAL 7 DAYS"))).otherwise(
        F.array().cast("array<date>"))


def monday_calendar(spark: SparkSession, start_date: str, end_date: str) -> DataFrame:
    """The Mondays of one range, with ISO week and month. Dates are read like sale dates."""
    one = spark.range(1).select(parse_date(F.lit(start_date)).alias("s"),
                                parse_date(F.lit(end_date)).alias("e"))
    return with_week_month(one.select(F.explode(mondays(F.col("s"), F.col("e"))).alias("forecast_date")))


def with_week_month(calendar: DataFrame) -> DataFrame:
    return (calendar.withColumn("week", iso_week("forecast_date"))
            .withColumn("month", month_of("forecast_date")))


def request_calendar(requests: DataFrame) -> DataFrame:
    """One row per request and Monday of its range; unreadable or empty ranges give none."""
    parsed = requests.select("request_id", parse_date("start_date").alias("s"),
                             parse_date("end_date").alias("e"))
    return with_week_month(parsed.select(
        "request_id", F.explode(mondays(F.col("s"), F.col("e"))).alias("forecast_date")))


def product_frames(history: DataFrame, best: DataFrame, key: str = "product") -> DataFrame:
    """Each candidate product's frozen features, cap base and display name."""
    keys = ["store_code", key]
    return (best.join(historical_max(history, key), keys)
            .join(first_product_name(history, key), keys))


def forecast_grid(frames: DataFrame, calendar: DataFrame, key: str = "product") -> DataFrame:
    """Mondays x candidate products, per store when the calendar has a store column.

    The calendar is a lookup of Mondays (bounded by the ranges asked for), broadcast after
    its size is checked; the product side is never replicated.
    """
    cal = measured(calendar)
    on = ["store_code"] if "store_code" in calendar.columns else []
    grid = frames.join(cal, on=on, how="inner") if on else frames.crossJoin(cal)
    return grid.select("store_code", "forecast_date", key, "week", "month", "product_idx",
                       "days_since_last_sale", "qty_avg_4", "max_qty", "product_name")


def cap_and_round(estimates: DataFrame, factor: float = CAP_FACTOR) -> DataFrame:
    """``capped_qty`` = least(raw_qty, factor x max_qty); ``predicted_qty`` = ceil of it.

    A null estimate stays null (``least`` alone would skip it).
    """
    raw = F.col("raw_qty")
    capped = F.when(raw.isNotNull(), F.least(raw, F.col("max_qty") * F.lit(factor)))
    return (estimates.withColumn("capped_qty", capped)
            .withColumn("predicted_qty", F.ceil("capped_qty").cast("bigint")))


def forecast_rows(capped: DataFrame, key: str = "product") -> DataFrame:
    return capped.select("store_code", "forecast_date", key, "product_name", "predicted_qty")


def forecast_from_scored(scored: DataFrame, history: DataFrame, calendar: DataFrame,
                         estimate: Callable[[DataFrame], DataFrame], key: str = "product",
                         threshold: float = SELL_THRESHOLD,
                         min_avg: float = MIN_ROLLING_MEAN) -> DataFrame:
    """The forecast rows from scored features and a quantity estimator.

    ``estimate`` maps grid rows to the same rows with ``raw_qty``: a fitted regressor in the
    real forecast.
    """
    cands = filter_candidates(scored, threshold, min_avg)
    best = best_candidate_line(cands, key)
    grid = forecast_grid(product_frames(history, best, key), calendar, key)
    # The grid (stores x Mondays x candidate products) is read once per store model; keep it
    # rather than recompute the history aggregates behind it for every store.
    grid = grid.persist(StorageLevel.MEMORY_AND_DISK)
    return forecast_rows(cap_and_round(estimate(grid)), key)
