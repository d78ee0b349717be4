"""Lookup tables whose real size is known before they are joined, and numbers of tasks that grow with the lines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Lines that one task gathers at most, about, however long the history.
LINES_PER_TASK = 500_000


def tasks_for(spark: SparkSession, lines: int) -> int:
    """Partitions to shuffle ``lines`` to: the session's number, or more if each would get too many lines."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), lines // LINES_PER_TASK)


def spread(df: DataFrame, lines: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to as many tasks as ``lines`` need, if the session's number gives each too many."""
    tasks = tasks_for(df.sparkSession, lines)
    return df.repartition(tasks, *keys) if tasks > tasks_for(df.sparkSession, 0) else df


def join_lookup(df: DataFrame, lookup: DataFrame, on: list[str], lines: int) -> DataFrame:
    """``df``, of about ``lines`` rows, joined with a lookup table that may be too large to broadcast.

    Both sides are dealt to as many tasks as the lines need. Otherwise Spark takes over the partitions of the
    lookup table, however few.
    """
    return join_streamed(spread(df, lines, *on), spread(lookup, lines, *on), on, lines)


def join_streamed(df: DataFrame, lookup: DataFrame, on: list[str], lines: int) -> DataFrame:
    """``df`` joined with a lookup table; of a long ``df``, only the lookup table's rows are held in memory.

    A merge join would sort all lines of a best seller in one task.
    """
    return df.join(lookup.hint("shuffle_hash") if lines > LINES_PER_TASK else lookup, on)


def measured(df: DataFrame) -> DataFrame:
    """``df`` kept after one evaluation, so that joins with it are planned from its size in bytes.

    Below ``spark.sql.autoBroadcastJoinThreshold`` Spark broadcasts it; above, the join is a shuffle whose
    skewed partitions adaptive execution splits.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
