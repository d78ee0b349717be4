"""Connected components of a link table, by alternating large-star and small-star steps.

Each step hangs nodes under the smallest node they can see, and the number of steps grows with the
logarithm of the longest chain. Links never leave the cluster: only a count and a checksum tell the
driver whether anything still moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import ensure_checkpoint_dir


def _hang(pairs: DataFrame) -> DataFrame:
    """Links every ``v`` seen by a node ``u``, and ``u``, to the smallest node ``u`` sees (itself included)."""
    least = pairs.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    hung = pairs.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return hung.unionByName(least.select("u", F.col("least").alias("v"))).where("u > v").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of the links ``a``, ``b``.

    Any orderable type serves as a node. Links with a null end and links of a node to itself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    state = None
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where(
        "a IS NOT NULL AND b IS NOT NULL AND a != b").distinct().checkpoint()
    while True:
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        down = _hang(_hang(both).checkpoint()).checkpoint()
        seen = tuple(down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if seen == state:
            break
        state = seen
    roots = down.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return down.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
