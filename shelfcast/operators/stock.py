"""What a store may be missing: goods that ran out, and goods that only other stores sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.codes import NO_CODE
from shelfcast.operators.sizing import measured


def suspected_stockouts(clean: DataFrame, max_chance: float = 0.001) -> DataFrame:
    """Pauses in a product's sales that are longer than chance explains, with the quantity probably missed.

    Time counts in the store's trading days, dates with any cleaned line, so closed days never make a pause longer.
    ``chance`` is that of so many days in a row without a sale, if the product sells on any day of its span as often
    as it did. Only lines with a quantity above 0 are sales.
    """
    days = clean.select("store_code", F.to_date("sale_ts").alias("day"), "product", "qty")
    order = Window.partitionBy("store_code").orderBy("day")
    trading = measured(days.select("store_code", "day").distinct().withColumn("nth", F.row_number().over(order)))
    sold = days.where((F.col("product") != NO_CODE) & (F.col("qty") > 0)).groupBy("store_code", "product", "day").agg(F.sum("qty").alias("qty"))
    # A product has one row a day from here on, so its windows are no longer than the calendar.
    product = Window.partitionBy("store_code", "product")
    last = trading.groupBy("store_code").agg(F.max("nth").alias("last"))
    placed = sold.join(trading, ["store_code", "day"]).join(last, "store_code").withColumns({
        "span": F.col("last") - F.min("nth").over(product) + 1, "sale_days": F.count(F.lit(1)).over(product),
        "total": F.sum("qty").over(product), "next": F.lead("nth").over(product.orderBy("nth"))})
    pause = F.coalesce("next", F.col("last") + 1) - F.col("nth") - 1
    chance = F.pow(1 - F.col("sale_days") / F.col("span"), pause)
    found = placed.withColumns({"pause_days": pause.cast("bigint"), "chance": chance}).where(
        (F.col("pause_days") > 0) & (F.col("chance") < max_chance))

    def date_of(name: str) -> DataFrame:
        return trading.select("store_code", F.col("nth").alias(f"{name}_nth"), F.col("day").alias(name))

    ends = found.withColumns({"first_day_nth": F.col("nth") + 1, "last_day_nth": (F.col("nth") + F.col("pause_days")).cast("int")})
    return ends.join(date_of("first_day"), ["store_code", "first_day_nth"]).join(date_of("last_day"), ["store_code", "last_day_nth"]).select(
        "store_code", "product", "first_day", "last_day", "pause_days", "chance",
        (F.col("pause_days") * F.col("total") / F.col("span")).alias("missed_qty"), F.col("next").isNull().alias("is_open"))


def assortment_gaps(clean: DataFrame, months: int = 6) -> DataFrame:
    """Products that other stores sold in the chain's last months and this one didn't, with what it could expect to sell.

    The expectation scales the others' quantity by this store's share of lines, so it is what the product would
    bring if it did as well here. Returns can make it negative.
    """
    latest = clean.agg(F.max("sale_ts")).first()[0]
    start = F.lit(latest).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(months)} MONTHS")
    coded = clean.where(F.col("product") != NO_CODE)
    held = coded.groupBy("store_code", "product").agg(
        F.count(F.when(F.col("sale_ts") >= start, 1)).alias("lines"), F.sum(F.when(F.col("sale_ts") >= start, F.col("qty"))).alias("qty"),
        F.max(F.col("sale_ts") < start).alias("before")).checkpoint()
    stores = measured(held.groupBy("store_code").agg(F.sum("lines").alias("store_lines")).where("store_lines > 0"))
    sold = held.where("lines > 0").join(stores, "store_code")
    codes = F.array(*[F.lit(r.store_code) for r in stores.select("store_code").collect()]).cast("array<string>")
    chain = sold.groupBy("product").agg(F.count(F.lit(1)).alias("other_stores"), F.sum("qty").alias("other_qty"),
                                        F.sum("store_lines").alias("other_lines"), F.collect_set("store_code").alias("have"))
    gaps = chain.withColumn("store_code", F.explode(F.array_except(codes, "have"))).join(stores, "store_code")
    earlier = held.where("before").select("store_code", "product", F.lit(True).alias("before"))
    return gaps.join(earlier, ["store_code", "product"], "left").select(
        "store_code", "product", "other_stores", "other_qty", (F.col("other_qty") * F.col("store_lines") / F.col("other_lines")).alias("expected_qty"),
        F.coalesce("before", F.lit(False)).alias("sold_before"))
