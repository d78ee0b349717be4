"""Best-seller ranking over a trailing period ending at each store's latest sale.

"Now" is the data's own last sale date (the anchor), not the wall clock, so a ranking of an
old export describes that export's last six months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.codes import NO_CODE
from shelfcast.operators.sizing import measured



def anchor_dates(clean: DataFrame, group_cols: tuple[str, ...] = ("store_code",),
                 count_lines: bool = True) -> DataFrame:
    """One row per store: ``anchor_ts``, its latest sale (``N/A`` lines included), and ``lines``."""
    aggs = [F.max("sale_ts").alias("anchor_ts")]
    if count_lines:
        aggs.append(F.count(F.lit(1)).alias("lines"))
    return clean.groupBy(*group_cols).agg(*aggs)


def store_anchors(rows: DataFrame, group_cols: tuple[str, ...] = ("store_code",)) -> DataFrame:
    """Anchors as a broadcastable lookup; ``rows`` may still hold repeated lines (max is unaffected)."""
    return measured(anchor_dates(rows, group_cols, count_lines=False))


def with_anchor(df: DataFrame, anchors: DataFrame,
                group_cols: tuple[str, ...] = ("store_code",)) -> DataFrame:
    return df.join(anchors.select(*group_cols, "anchor_ts"), on=list(group_cols), how="inner")


def trailing_months(df: DataFrame, anchors: DataFrame, months: int = 6,
                    group_cols: tuple[str, ...] = ("store_code",)) -> DataFrame:
    """Lines on or after the anchor minus ``months`` calendar months (month-end clamped)."""
    cutoff = F.col("anchor_ts") - F.expr(f"INTERVAL {int(months)} MONTHS")
    return with_anchor(df, anchors, group_cols).where(F.col("sale_ts") >= cutoff).drop("anchor_ts")


def quantity_by_product(df: DataFrame, key: str = "product",
                        group_cols: tuple[str, ...] = ("store_code",)) -> DataFrame:
    """Total quantity and line count per store and product; uncoded and null keys left out."""
    keyed = df.where(F.col(key).isNotNull())
    if key == "product":
        keyed = keyed.where(F.col(key) != NO_CODE)
    return keyed.groupBy(*group_cols, key).agg(
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("total_qty"), F.count(F.lit(1)).alias("lines"))


def top_k(totals: DataFrame, k: int = 10, key: str = "product",
          group_cols: tuple[str, ...] = ("store_code",)) -> DataFrame:
    """The ``k`` largest totals per store, ties by key ascending, ranked 1..k without gaps.

    The row_number filter lets Spark keep only the top ``k`` of each partition before the
    shuffle, so a store with a huge catalogue does not ship it to one task.
    """
    order = Window.partitionBy(*group_cols).orderBy(F.desc("total_qty"), F.asc(key))
    return (totals.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k))


def product_names(clean: DataFrame, key: str = "product",
                  group_cols: tuple[str, ...] = ("store_code",)) -> DataFrame:
    """Every distinct (store, product, memo) with its line count; a null memo is a name."""
    return clean.groupBy(*group_cols, key, "memo").agg(F.count(F.lit(1)).alias("lines"))


def attach_names(top: DataFrame, clean: DataFrame, key: str = "product",
                 group_cols: tuple[str, ...] = ("store_code",)) -> DataFrame:
    """One row per ranked product and each distinct memo it carries anywhere in the history.

    Names are reduced to distinct triples map-side before they meet the (small) ranking.
    """
    names = clean.select(*group_cols, key, "memo").distinct()
    return top.join(names, on=[*group_cols, key], how="inner")


def best_sellers(clean: DataFrame, k: int = 10, months: int = 6, key: str = "product",
                 group_cols: tuple[str, ...] = ("store_code",),
                 anchors: DataFrame | None = None) -> DataFrame:
    """Per store, the ``k`` products with the most quantity in the trailing months, with names."""
    anchors = store_anchors(clean, group_cols) if anchors is None else anchors
    window = trailing_months(clean, anchors, months, group_cols)
    ranked = top_k(quantity_by_product(window, key, group_cols), k, key, group_cols)
    return attach_names(ranked.select(*group_cols, key, "total_qty"), clean, key, group_cols)


def memo_variants(names: DataFrame, key: str = "product",
                  group_cols: tuple[str, ...] = ("store_code",)) -> DataFrame:
    """Products with more than one distinct memo in a store (a null memo counts as one)."""
    coded = names.where(F.col(key) != NO_CODE) if key == "product" else names
    return (coded.groupBy(*group_cols, key)
            .agg(F.count(F.lit(1)).alias("memo_count"), F.sum("lines").alias("lines"),
                 F.max(F.col("memo").isNull()).alias("has_null_memo"))
            .where(F.col("memo_count") > 1))


def approx_monthly_products(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per store and calendar month: estimated distinct coded products and exact line count.

    HyperLogLog++ keeps a fixed-size sketch per group, merged map-side, so the estimate costs
    no shuffle of product keys however large the catalogue.
    """
    coded = F.when(F.col("product") != NO_CODE, F.col("product"))
    return (clean.groupBy("store_code", F.trunc("sale_ts", "month").alias("month_start"))
            .agg(F.approx_count_distinct(coded, rsd).cast("double").alias("products"),
                 F.count(F.lit(1)).alias("lines")))


def weekly_sales(clean: DataFrame, key: str = "product") -> DataFrame:
    """Quantity and lines per store, product and ISO week (weeks start on Monday).

    The forecast gives a typical line quantity per Monday; this is the weekly total it is
    often compared with. Uncoded lines are left out; partial aggregation keeps hot products
    from gathering in one task.
    """
    coded = clean.where(F.col(key).isNotNull())
    if key == "product":
        coded = coded.where(F.col(key) != NO_CODE)
    return (coded.groupBy("store_code", key, F.to_date(F.date_trunc("week", "sale_ts")).alias("week_start"))
            .agg(F.coalesce(F.sum("qty"), F.lit(0.0)).alias("total_qty"), F.count(F.lit(1)).alias("lines")))
