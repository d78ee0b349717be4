"""Products that customers buy together.

A basket is the set of coded products on one transaction's lines. Pairs are formed within a basket only,
so their number follows what a customer carries, not how many transactions a store has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.codes import NO_CODE
from shelfcast.operators.sizing import measured


def bought_together(lines: DataFrame) -> DataFrame:
    """Per store, each pair of products with a common basket, and how much likelier than chance that is.

    Lines sold back or without a product code or transaction number are in no basket. ``lift`` is 1 when two
    products meet as often as they would by chance. Repeated lines change nothing.
    """
    sold = lines.where((F.col("qty") > 0) & (F.col("product") != NO_CODE) & F.col("txn_num").isNotNull())
    baskets = sold.groupBy("store_code", "txn_num").agg(F.array_sort(F.collect_set("product")).alias("held"))
    placed = baskets.select("store_code", "held", F.posexplode("held").alias("at", "product_a"))
    pairs = placed.select("store_code", "at", "product_a", F.explode(
        F.slice("held", F.col("at") + 1, F.size("held"))).alias("product_b"))
    # A product is also paired with itself: that counts its baskets, and the first of each basket counts them all.
    counts = measured(pairs.groupBy("store_code", "product_a", "product_b").agg(
        F.count(F.lit(1)).alias("baskets_both"), F.count_if(F.col("at") == 0).alias("leading")))
    own = counts.where("product_a = product_b")
    stores = own.groupBy("store_code").agg(F.sum("leading").alias("baskets"))
    found = (counts.where("product_a != product_b")
             .join(own.select("store_code", "product_a", F.col("baskets_both").alias("baskets_a")), ["store_code", "product_a"])
             .join(own.select("store_code", "product_b", F.col("baskets_both").alias("baskets_b")), ["store_code", "product_b"])
             .join(stores, "store_code"))
    chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return found.select("store_code", "product_a", "product_b", "baskets_both", "baskets_a", "baskets_b",
                        (F.col("baskets_both").cast("double") * F.col("baskets") / chance).alias("lift"))
