"""Per-line features of the forecast, over the history of each store's active products.

A product is active when it sold in the four weeks up to its store's anchor; its whole
history then feeds the features. Rolling statistics count lines, not weeks: the frame is
a line and the three lines before it of the same product, ordered by (sale_ts, line_id).

Rolling frames and the next-line label are computed without a per-product window: lines
are numbered within their product (see :mod:`shelfcast.operators.ordering`) and cut by number
into blocks, each with copies of the few lines around it that its own lines read. A best seller
on a tenth of all lines is thereby spread over all tasks instead of one, and a task holds a
group for each block, not for each line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.codes import NO_CODE
from shelfcast.functions.dates import iso_week, month_of, whole_days_between
from shelfcast.operators.ordering import number_within
from shelfcast.operators.sizing import join_lookup, measured, tasks_for

STORE = ("store_code",)
# Consecutive lines of one product that are read together.
BLOCK_LINES = 1000
MODEL_FEATURES = ["product_idx", "week", "month", "days_since_last_sale", "qty_avg_4"]


def keyed_lines(clean: DataFrame, key: str = "product") -> DataFrame:
    """Lines that can carry features: a known key and a quantity."""
    out = clean.where(F.col(key).isNotNull() & F.col("qty").isNotNull() & ~F.isnan("qty"))
    if key == "product":
        out = out.where(F.col(key) != NO_CODE)
    return out


def active_products(clean: DataFrame, anchors: DataFrame, key: str = "product",
                    weeks: int = 4) -> DataFrame:
    """Per store, products with a line in the ``weeks`` x 7 days up to the anchor, and their last sale."""
    last = keyed_lines(clean, key).groupBy("store_code", key).agg(
        F.max("sale_ts").alias("last_sale_ts"))
    cutoff = F.col("anchor_ts") - F.expr(f"INTERVAL {7 * int(weeks)} DAYS")
    return (last.join(anchors.select("store_code", "anchor_ts"), "store_code")
            .where(F.col("last_sale_ts") >= cutoff).select("store_code", key, "last_sale_ts"))


def recent_products(lines: DataFrame, key: str = "product", weeks: int = 4) -> DataFrame:
    """Active products as :func:`active_products` gives them, with their store's ``anchor_ts``.

    One aggregation over the lines yields both, so only a row per product is shuffled. Repeated
    lines change nothing. The window holds one store's catalogue.
    """
    last = lines.groupBy("store_code", key).agg(F.max("sale_ts").alias("last_sale_ts"), F.max(
        F.when(F.col("qty").isNotNull() & ~F.isnan("qty"), F.col("sale_ts"))).alias("last_keyed_ts"))
    dated = last.withColumn("anchor_ts", F.max("last_sale_ts").over(Window.partitionBy("store_code")))
    cutoff = F.col("anchor_ts") - F.expr(f"INTERVAL {7 * int(weeks)} DAYS")
    known = F.col(key).isNotNull() & (F.col(key) != NO_CODE if key == "product" else F.lit(True))
    return (dated.where(known & F.col("store_code").isNotNull() & (F.col("last_keyed_ts") >= cutoff))
            .select("store_code", key, F.col("last_keyed_ts").alias("last_sale_ts"), "anchor_ts"))


def active_history(clean: DataFrame, active: DataFrame, key: str = "product") -> DataFrame:
    """Every line of an active product of its store, over the product's whole history."""
    keys = measured(active.select("store_code", key).distinct())
    # An inner join, since Spark moves a semi join to before the lines are dealt out.
    return join_lookup(keyed_lines(clean, key), keys, ["store_code", key], clean.count())


def active_row_count(stores: DataFrame, history: DataFrame, key: str = "product") -> DataFrame:
    """Per store in ``stores``: active lines and active products, 0 when none."""
    counts = history.groupBy("store_code").agg(
        F.count(F.lit(1)).alias("active_lines"), F.countDistinct(key).alias("active_products"))
    return (stores.select("store_code").join(counts, "store_code", "left")
            .select("store_code", F.coalesce("active_lines", F.lit(0)).alias("active_lines"),
                    F.coalesce("active_products", F.lit(0)).alias("active_products")))


def days_since_last_sale(active: DataFrame, anchors: DataFrame, key: str = "product") -> DataFrame:
    """Whole days from each active product's last sale to its store's anchor."""
    return days_to_anchor(active.join(anchors.select("store_code", "anchor_ts"), "store_code"), key)


def days_to_anchor(recent: DataFrame, key: str = "product") -> DataFrame:
    """:func:`days_since_last_sale` of products that carry their store's ``anchor_ts``."""
    return recent.select("store_code", key,
                         whole_days_between("last_sale_ts", "anchor_ts").alias("days_since_last_sale"))


def recency_weeks(days: DataFrame, key: str = "product") -> DataFrame:
    return days.select("store_code", key,
                       (F.col("days_since_last_sale") / F.lit(7.0)).alias("recency_weeks"))


def encode_products(active: DataFrame, key: str = "product") -> DataFrame:
    """Dense 0-based index of each store's active products in ascending key order.

    The index is a plain integer feature. The window holds one store's catalogue, not its
    lines.
    """
    order = Window.partitionBy("store_code").orderBy(F.asc(key))
    return active.select("store_code", key,
                         (F.row_number().over(order) - 1).cast("int").alias("product_idx"))


def first_product_name(history: DataFrame, key: str = "product") -> DataFrame:
    """The memo of each product's first line by (sale_ts, line_id), null included."""
    return history.groupBy("store_code", key).agg(
        F.min_by(F.struct(F.col("memo").alias("m")), F.struct("sale_ts", "line_id"))["m"]
        .alias("product_name"))


def historical_max(history: DataFrame, key: str = "product") -> DataFrame:
    """Largest single-line quantity of each product over all its lines."""
    return history.groupBy("store_code", key).agg(F.max("qty").alias("max_qty"))


def calendar_features(df: DataFrame, ts: str = "sale_ts") -> DataFrame:
    return df.withColumn("week", iso_week(ts)).withColumn("month", month_of(ts))


def _ordered_sum(values: list[Column]) -> Column:
    """Left-to-right double sum of the non-null values (nulls only lead)."""
    total = None
    for v in values:
        total = v if total is None else F.when(total.isNull(), v).when(v.isNull(), total).otherwise(total + v)
    return total


def rolling_frames(history: DataFrame, anchors: DataFrame, key: str = "product",
                   size: int = 4, horizon_days: int = 7, lines: int | None = None) -> DataFrame:
    """Per line: ``qty_sum_4``, ``qty_avg_4`` over the line and the ``size``-1 before it, and ``label``.

    ``label`` is 1 when the product's next line is dated no later than the anchor plus
    ``horizon_days``. Sums are taken in line order, oldest first. ``lines`` is the length of the history, if known.
    """
    keys = ["store_code", key]
    tasks = tasks_for(history.sparkSession, history.count() if lines is None else lines)
    numbered = number_within(history.select(*keys, "line_id", "sale_ts", "qty"),
                             keys, ["sale_ts", "line_id"], name="_seq", num_partitions=tasks)
    # A line is read by the line before it and the ``size``-1 after it, so it goes to every block that holds one of them.
    first, last = F.greatest(F.col("_seq") - 2, F.lit(0)), F.col("_seq") + F.lit(size - 2)
    blocks = F.sequence(F.floor(first / BLOCK_LINES), F.floor(last / BLOCK_LINES))
    placed = numbered.withColumn("_block", F.explode(blocks)).repartition(tasks, *keys, "_block")
    block = F.sort_array(F.collect_list(F.struct("_seq", "line_id", "sale_ts", "qty")))

    def framed(line: Column, at: Column) -> Column:
        return F.struct(*[line[c].alias(c) for c in ("_seq", "line_id", "sale_ts")], F.get("_lines", at + 1)["sale_ts"].alias("_next_ts"),
                        *[F.get("_lines", at - j)["qty"].alias(f"_q{j}") for j in range(size)])

    frames = placed.groupBy(*keys, "_block").agg(block.alias("_lines")).select(*keys, "_block", F.inline(F.transform("_lines", framed)))
    frames = frames.where(F.col("_block") == F.floor((F.col("_seq") - 1) / BLOCK_LINES))
    window = [F.col(f"_q{j}") for j in reversed(range(size))]
    total = _ordered_sum(window)
    count = sum((c.isNotNull().cast("int") for c in window), F.lit(0))
    labelled = frames.join(anchors.select("store_code", "anchor_ts"), "store_code")
    within = F.col("_next_ts") <= F.col("anchor_ts") + F.expr(f"INTERVAL {int(horizon_days)} DAYS")
    return labelled.select(
        "line_id", *keys, "sale_ts", F.col("_q0").alias("qty"),
        total.alias("qty_sum_4"), (total / count).alias("qty_avg_4"),
        F.coalesce(within, F.lit(False)).cast("int").alias("label"))


def product_profile(active: DataFrame, anchors: DataFrame, key: str = "product") -> DataFrame:
    """Per store and active product: ``product_idx`` and ``days_since_last_sale``."""
    idx = encode_products(active, key)
    days = days_since_last_sale(active, anchors, key)
    return idx.join(days, ["store_code", key])


def sales_features(history: DataFrame, active: DataFrame, anchors: DataFrame,
                   key: str = "product") -> DataFrame:
    """One feature row per active line; no column is null."""
    lines = history.count()
    frames = rolling_frames(history, anchors, key, lines=lines)
    profile = measured(product_profile(active, anchors, key))
    out = calendar_features(join_lookup(frames, profile, ["store_code", key], lines))
    return out.select("line_id", "store_code", key, "sale_ts", "product_idx", "week", "month",
                      "days_since_last_sale", "qty_avg_4", "qty_sum_4", "label", "qty")
