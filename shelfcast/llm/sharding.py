"""Assignment of rows to shards by jump consistent hashing.

A key walks through the shard numbers in jumps: from shard ``b`` the next jump lands on
``floor((b + 1) / r)`` with ``r`` drawn from (0, 1] by hashing the key again, and the last landing
below the number of shards is the key's shard. No ring or table is kept, shards come out equally
likely, and one more shard takes 1/(n+1) of the keys while every other key stays where it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.rows import named
from shelfcast.operators.ordering import number_within
from shelfcast.sources.tables import read_table

# A key makes about ln(shards) jumps; more than this many has a chance below 1e-40 for a million
# shards, and a key stopped there would still hold a valid and stable shard.
MOST_JUMPS = 96


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of each key; a null key has a shard as well."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    start = F.struct(F.lit(0).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"),
                     F.xxhash64(key).alias("draw"))

    def jump(state: Column, _: Column) -> Column:
        draw = F.xxhash64(state["draw"])
        unit = (F.shiftrightunsigned(draw, 33) + 1) / F.lit(float(1 << 31))
        landing = F.floor((state["next"] + 1) / unit).cast("bigint")
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("shard"), landing.alias("next"), draw.alias("draw")))

    steps = F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS)))
    return F.aggregate(steps, start, jump, lambda state: state["shard"].cast("int"))


def assign_shards(df: DataFrame, key: str, shards: int, name: str = "shard") -> DataFrame:
    """``df`` with the shard of each row's key in column ``name`` (replacing one of that name).

    Rows with equal keys, repeated rows and rows with a null key among them, share a shard.
    """
    return df.withColumn(name, jump_shard(named(key), shards))


def write_shards(df: DataFrame, key: str, shards: int, path: str) -> None:
    """Writes one folder ``shard=N`` of Parquet files per shard; large shards get several files."""
    assign_shards(df, key, shards).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard, its gapless slot there, and its shard once one more is added."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                        F.crc32(text).alias("text_crc32"))
    placed = assign_shards(assign_shards(sized, "doc_id", shards), "doc_id", shards + 1, "grown_shard")
    slotted = number_within(placed, ["shard"], ["doc_id", "text_crc32"], name="slot")
    return slotted.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                          (F.col("slot") - 1).alias("slot"), "grown_shard")
