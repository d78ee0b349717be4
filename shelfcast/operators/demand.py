"""Weekly demand per store and product: zero-filled series, forecasts and ranges.

Most products sell in few weeks, so a forecast has to learn from the empty weeks as well. A series holds
the total of every whole week (Monday to Sunday) since a product's first sale, zeros included, for at most
two years. The forecast is its mean with older weeks counting less; how much less is chosen per store by the
error on the last four weeks. A range is the shortest one that holds a given share of the product's own weeks. The
share is raised, for each store and for products sold often or rarely, until ranges made without the last four weeks
hold as many of them as asked (split conformal calibration).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.features import keyed_lines
from shelfcast.operators.sizing import measured

SERIES_WEEKS = 104
RANGE_WEEKS = 52
HELD_OUT = 4
DECAYS = (0.0, 0.02, 0.05, 0.1, 0.2)
SHARES = (0.5, 0.6, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 0.98, 1.0)


def monday(ts: str | Column) -> Column:
    """The Monday of a time's week."""
    return F.to_date(F.date_trunc("week", ts))


def weekly_series(clean: DataFrame, anchors: DataFrame, active: DataFrame, weeks: int = SERIES_WEEKS) -> DataFrame:
    """Per active product ``totals``, the quantity of each whole week since its first sale, oldest first.

    A week is whole if it ended by the date of the store's last sale. ``begun_qty`` is what sold in the week under
    way, and ``recent_qty`` a quarter of the quantity of the last 28 days. Sales are summed per week before a
    product's weeks meet, so a best seller is no larger than any other product.
    """
    lines = keyed_lines(clean).join(anchors.select("store_code", "anchor_ts"), "store_code")
    under_way = monday(F.date_add(F.to_date("anchor_ts"), 1))
    age = F.floor(F.datediff(under_way, monday("sale_ts")) / 7).cast("int")
    recent = F.col("sale_ts") > F.col("anchor_ts") - F.expr(f"INTERVAL {7 * HELD_OUT} DAYS")
    sold = lines.groupBy("store_code", "product", age.alias("age")).agg(
        F.sum("qty").alias("total"), F.sum(F.when(recent, F.col("qty"))).alias("recent"))
    whole = F.when(F.col("age") > 0, F.struct("age", "total"))
    series = sold.groupBy("store_code", "product").agg(
        F.max("age").alias("first"), F.map_from_entries(F.collect_list(F.when(F.col("age") <= weeks, whole))).alias("sold"),
        F.coalesce(F.sum(F.when(F.col("age") <= 0, F.col("total"))), F.lit(0.0)).alias("begun_qty"),
        (F.coalesce(F.sum("recent"), F.lit(0.0)) / HELD_OUT).alias("recent_qty"))
    length = F.least("first", F.lit(weeks))
    ages = F.when(length > 0, F.sequence(length, F.lit(1))).otherwise(F.array().cast("array<int>"))
    return series.join(active.select("store_code", "product"), ["store_code", "product"], "left_semi").select(
        "store_code", "product", F.transform(ages, lambda a: F.coalesce(F.try_element_at("sold", a), F.lit(0.0))).alias("totals"),
        "begun_qty", "recent_qty")


def decayed_mean(totals: Column, decay: Column) -> Column:
    """The mean of a series in which each week counts ``decay`` less than the one after it; null for an empty one."""
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("weight"))
    return F.aggregate(totals, start, lambda s, x: F.struct(
        (s["sum"] * (1 - decay) + x).alias("sum"), (s["weight"] * (1 - decay) + 1).alias("weight")),
        lambda s: F.try_divide(s["sum"], s["weight"]))


def before_last(totals: Column, weeks: int = HELD_OUT) -> Column:
    """The series without its last weeks."""
    return F.slice(totals, 1, F.greatest(F.size(totals) - weeks, F.lit(0)))


def last_weeks(totals: Column, weeks: int = HELD_OUT) -> Column:
    return F.slice(totals, F.greatest(F.size(totals) - weeks, F.lit(0)) + 1, weeks)


def store_decays(series: DataFrame) -> DataFrame:
    """Per store the ``decay`` whose forecasts came closest, in squares, to the last four weeks; 0 where none has earlier weeks."""
    tried = series.select("store_code", "totals", F.explode(F.array(*[F.lit(d) for d in DECAYS])).alias("decay"))
    guess = decayed_mean(before_last(F.col("totals")), F.col("decay"))
    missed = F.aggregate(last_weeks(F.col("totals")), F.lit(0.0), lambda s, x: s + (x - F.col("guess")) * (x - F.col("guess")))
    errors = tried.withColumn("guess", guess).groupBy("store_code", "decay").agg(F.sum(missed).alias("error"))
    return errors.groupBy("store_code").agg(F.min_by("decay", F.struct(F.coalesce("error", F.lit(float("inf"))), "decay")).alias("decay"))


def weekly_demand(series: DataFrame) -> DataFrame:
    """Per product ``predicted_qty``, the quantity expected in a week, never below 0, and ``recent_qty``.

    A product without a whole week behind it is expected to sell what it has sold so far.
    """
    chosen = series.join(measured(store_decays(series)), "store_code")
    expected = F.coalesce(decayed_mean(F.col("totals"), F.col("decay")), "begun_qty")
    return chosen.select("store_code", "product", F.greatest(expected, F.lit(0.0)).alias("predicted_qty"), "recent_qty")


def shortest_range(totals: Column, share: Column) -> Column:
    """``low`` and ``high`` of the shortest range that holds ``share`` of the last year's weeks; null for an empty series."""
    def of(ordered: Column) -> Column:
        held = F.least(F.ceil((F.size(ordered) + 1) * share - 1e-9), F.size(ordered)).cast("int")
        return F.array_min(F.transform(F.sequence(F.lit(0), F.size(ordered) - held), lambda i: F.struct(
            (F.get(ordered, i + held - 1) - F.get(ordered, i)).alias("width"), F.get(ordered, i).alias("low"),
            F.get(ordered, i + held - 1).alias("high"))))
    # Inside a function over a one-element array the weeks are put in order once.
    ranges = F.transform(F.array(F.array_sort(last_weeks(totals, RANGE_WEEKS))), of)
    return F.when(F.size(totals) > 0, F.get(ranges, 0))


def sells_often(totals: Column) -> Column:
    """Whether most of the last half year's weeks had sales."""
    recent = last_weeks(totals, RANGE_WEEKS // 2)
    return 2 * F.size(F.filter(recent, lambda x: x != 0)) > F.size(recent)


def range_shares(series: DataFrame, level: float) -> DataFrame:
    """Per store and ``often``: the least share, ``level`` or more, whose ranges held enough of the last four weeks.

    Enough is halfway from ``level`` to all: coming weeks differ from those just past more than these do among
    themselves, as sales grow and have seasons.
    """
    tried = series.select("store_code", "totals", before_last(F.col("totals")).alias("before"),
                          F.explode(F.array(*[F.lit(s) for s in SHARES])).alias("share")).where("size(before) > 0")
    held = F.size(F.filter(last_weeks(F.col("totals")), lambda x: (x >= F.col("r.low")) & (x <= F.col("r.high"))))
    tested = tried.select("store_code", "share", sells_often(F.col("before")).alias("often"), "totals",
                          shortest_range(F.col("before"), F.col("share")).alias("r"))
    caught = tested.groupBy("store_code", "often", "share").agg((F.sum(held) / (HELD_OUT * F.count(F.lit(1)))).alias("caught"))
    return caught.groupBy("store_code", "often").agg(
        F.coalesce(F.min(F.when((F.col("share") >= level) & (F.col("caught") >= (1 + level) / 2), F.col("share"))), F.lit(1.0)).alias("share"))


def demand_ranges(series: DataFrame, level: float = 0.8) -> DataFrame:
    """Per product ``low_qty`` and ``high_qty``, between which a week's quantity lies with probability ``level``.

    A higher level never gives a narrower range. A product without a whole week behind it ranges from nothing
    to what it has sold so far.
    """
    if not 0 < level < 1:
        raise ValueError("level must lie between 0 and 1")
    kinds = series.withColumn("often", F.coalesce(sells_often(F.col("totals")), F.lit(False)))
    found = kinds.join(measured(range_shares(series, level)), ["store_code", "often"], "left").withColumn(
        "r", shortest_range(F.col("totals"), F.coalesce("share", F.lit(1.0))))
    return found.select("store_code", "product", F.coalesce("r.low", F.least("begun_qty", F.lit(0.0))).alias("low_qty"),
                        F.coalesce("r.high", F.greatest("begun_qty", F.lit(0.0))).alias("high_qty"))


def weekly_totals(clean: DataFrame) -> DataFrame:
    """What each store sold of each product per week, under the week's Monday as ``forecast_date``."""
    return keyed_lines(clean).groupBy("store_code", "product", monday("sale_ts").alias("forecast_date")).agg(F.sum("qty").alias("sold_qty"))


def demand_report(forecast: DataFrame, sold: DataFrame) -> DataFrame:
    """Per store how far weekly forecasts, and the recent average, were from what sold, and how many totals the ranges held."""
    compared = forecast.join(sold, ["store_code", "product", "forecast_date"], "left").withColumn("sold_qty", F.coalesce("sold_qty", F.lit(0.0)))

    def errors(name: str, guess: str) -> list[Column]:
        off = F.col(guess) - F.col("sold_qty")
        return [F.avg(F.abs(off)).alias(f"{name}mae"), F.sqrt(F.avg(off * off)).alias(f"{name}rmse")]

    inside = F.col("sold_qty").between(F.col("low_qty"), F.col("high_qty")).cast("double")
    return compared.groupBy("store_code").agg(
        F.count(F.lit(1)).alias("weekly_totals"), *errors("", "predicted_qty"), *errors("recent_", "recent_qty"),
        F.avg(inside).alias("held_share"), F.avg(F.when(F.col("often"), inside)).alias("held_share_often"),
        F.avg(F.col("high_qty") - F.col("low_qty")).alias("mean_width"))
