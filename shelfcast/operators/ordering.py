"""Gap-free numbering of ordered rows within groups, without funnelling a group into one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of a group to one
task, so a group holding a third of the data is sorted by a single core. Here the rows are
range-partitioned on ``(g, o)``, which splits a large group across many partitions; each row
takes its position inside its partition, and a small table of per-partition counts gives
each partition's offset within the group.

Range bounds are sampled from the input, whose row order after a shuffle is not fixed, so two
evaluations of the partitioned rows need not agree. The tagged rows are therefore written
once with a reliable ``checkpoint()`` to the shared checkpoint folder, and both the counts
and the numbering read that copy; a lost executor re-reads it instead of re-sampling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import ensure_checkpoint_dir


def number_within(df: DataFrame, group_cols: list[str], order_cols: list[str],
                  name: str = "seq", num_partitions: int | None = None) -> DataFrame:
    """Adds ``name``: 1, 2, 3 ... per group in ``order_cols`` order.

    ``group_cols + order_cols`` must be unique (a total order); the result is then the same
    on every run and for any partitioning of the input.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *group_cols, "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if n > int(spark.conf.get("spark.sql.shuffle.partitions")):
        # Otherwise a join too large to broadcast gathers all rows in the session's number of tasks; the hint saves sorting them.
        ranged, offsets = (side.repartition(n, "_part", *group_cols) for side in (ranged, offsets))
        offsets = offsets.hint("shuffle_hash")
    out = ranged.join(offsets, on=["_part", *group_cols], how="inner")
    seq = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias(name)
    return out.select(*df.columns, seq)
