"""What each store's ledger held at a past moment.

A line is known from the moment that it is both sold and exported. A store's ledger therefore changes only
at those moments, few of them since exports are weekly; every request is answered from the state it fell in.
Requests and states meet on the calendar day, so neither side is gathered by store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.codes import NO_CODE
from shelfcast.operators.sizing import measured

# Later than any line.
FOREVER = "9999-12-31 23:59:59"


def ledger_states(lines: DataFrame, weeks: int = 4) -> DataFrame:
    """Per store and moment ``known_at`` at which lines became known, until the next one (``until``, null for the last):

    ``known_lines``, their latest sale ``anchor_ts``, ``active_products`` with a known line in the ``weeks`` x 7
    days up to it, and ``missing_lines``, those sold by then but not yet exported. Each line must be there once.
    """
    span = F.expr(f"INTERVAL {7 * int(weeks)} DAYS")
    history = measured(lines.groupBy("store_code", "product", F.greatest("exported_at", "sale_ts").alias("known_at"))
                       .agg(F.count(F.lit(1)).alias("n"), F.max("sale_ts").alias("last_ts")))
    so_far = Window.partitionBy("store_code").orderBy("known_at")
    states = measured(
        history.groupBy("store_code", "known_at").agg(F.sum("n").alias("n"), F.max("last_ts").alias("last_ts"))
        .select("store_code", "known_at", F.lead("known_at").over(so_far).alias("until"),
                F.sum("n").over(so_far).alias("known_lines"), F.max("last_ts").over(so_far).alias("anchor_ts")))

    active = active_counts(history.where(F.col("product") != NO_CODE), states, span)

    # All known lines are dated up to the anchor, so the missing ones are the other lines dated up to it.
    sold = measured(lines.groupBy("store_code", "sale_ts").agg(F.count(F.lit(1)).alias("n")).withColumn("day", F.to_date("sale_ts")))
    earlier = Window.partitionBy("store_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = sold.groupBy("store_code", "day").agg(F.sum("n").alias("n")).select(
        "store_code", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    anchors = states.select("store_code", "anchor_ts", F.to_date("anchor_ts").alias("day")).distinct()
    dated = (anchors.join(sold, ["store_code", "day"]).where("sale_ts <= anchor_ts")
             .groupBy("store_code", "day", "anchor_ts").agg(F.sum("n").alias("same_day"))
             .join(before, ["store_code", "day"])
             .select("store_code", "anchor_ts", (F.col("before") + F.col("same_day")).alias("dated_lines")))
    return (states.join(active, ["store_code", "known_at"], "left").join(dated, ["store_code", "anchor_ts"])
            .select("store_code", "known_at", "until", "known_lines", "anchor_ts",
                    F.coalesce("active_products", F.lit(0)).alias("active_products"),
                    (F.col("dated_lines") - F.col("known_lines")).alias("missing_lines")))


def active_counts(history: DataFrame, states: DataFrame, span: Column) -> DataFrame:
    """Per store and state, ``active_products``: the products with a known line at most ``span`` before the anchor.

    A line makes its product active from the moment it is known until the anchor has moved on by more than
    ``span``. A product's stretches are joined, and a running total of their starts and ends counts the active
    products, so the work grows with the lines and not with lines times states.
    """
    by_anchor = Window.partitionBy("store_code").orderBy("anchor_ts")
    moves = (states.groupBy("store_code", "anchor_ts").agg(F.min("known_at").alias("ends_at"))
             .withColumn("from_ts", F.lag("anchor_ts").over(by_anchor)).where("from_ts IS NOT NULL"))
    moves = measured(moves.select(
        F.col("store_code").alias("moved_store"), "ends_at", "from_ts", F.col("anchor_ts").alias("to_ts"),
        F.explode(F.sequence(F.to_date("from_ts"), F.to_date("anchor_ts"))).alias("moved_day")))

    recent = (history.join(states.select("store_code", "known_at", "anchor_ts"), ["store_code", "known_at"])
              .withColumn("last_day_ts", F.col("last_ts") + span).where("last_day_ts >= anchor_ts")
              .select("store_code", "product", "known_at", "last_day_ts", F.to_date("last_day_ts").alias("day")))
    # The anchor's first move past the line's last moment; without one the product stays active.
    past = ((F.col("store_code") == F.col("moved_store")) & (F.col("day") == F.col("moved_day"))
            & (F.col("from_ts") <= F.col("last_day_ts")) & (F.col("last_day_ts") < F.col("to_ts")))
    stretches = recent.join(moves, past, "left").select(
        "store_code", "product", "known_at", F.coalesce("ends_at", F.lit(FOREVER).cast("timestamp_ntz")).alias("ends_at"))
    earlier = Window.partitionBy("store_code", "product").orderBy("known_at").rowsBetween(Window.unboundedPreceding, -1)
    added = (stretches.withColumn("starts_at", F.greatest("known_at", F.max("ends_at").over(earlier)))
             .where("starts_at < ends_at"))
    changes = added.select("store_code", F.explode(F.array(
        F.struct(F.col("starts_at").alias("known_at"), F.lit(1).alias("change")),
        F.struct(F.col("ends_at").alias("known_at"), F.lit(-1).alias("change")))).alias("c")).select("store_code", "c.*")
    changed = changes.groupBy("store_code", "known_at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("store_code").orderBy("known_at")
    return states.select("store_code", "known_at").join(changed, ["store_code", "known_at"], "left").select(
        "store_code", "known_at", F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("active_products"))


def replay_requests(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Each request (``request_id``, ``store_code``, ``submitted_at``) with its store's ledger as it then was.

    A request from before the store's first known line gets a null anchor and zeros.
    """
    last = requests.agg(F.max("submitted_at").alias("last_request"))
    states = ledger_states(lines).join(F.broadcast(last)).where("known_at <= last_request")  # one row
    daily = states.withColumn("day", F.explode(F.sequence(
        F.to_date("known_at"), F.to_date(F.least("until", "last_request"))))).drop("last_request")
    asked = requests.select("request_id", "store_code", "submitted_at", F.to_date("submitted_at").alias("day"))
    then = ((asked["store_code"] == daily["store_code"]) & (asked["day"] == daily["day"])
            & (F.col("known_at") <= F.col("submitted_at")) & (F.col("until").isNull() | (F.col("submitted_at") < F.col("until"))))
    return asked.join(daily, then, "left").select(
        "request_id", asked["store_code"], F.coalesce("known_lines", F.lit(0)).alias("known_lines"), "anchor_ts",
        F.coalesce("active_products", F.lit(0)).alias("active_products"),
        F.coalesce("missing_lines", F.lit(0)).alias("missing_lines"))
