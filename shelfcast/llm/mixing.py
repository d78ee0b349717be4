"""Mixing the documents of several sources to target weights, in an order that is even at any length.

Each source's documents are shuffled, laid end to end and cut into blocks of equally many words. The schedule is
a row of slots, one block each. Slot i takes the i-th van der Corput point, a number from 0 to 1 that falls as
far as it can from all earlier ones, and belongs to the source in whose part of the cumulative weights that point
lies; so any stretch of the schedule holds the sources nearly in proportion. A source's n-th slot takes its n-th
block, beginning anew when all are used, and its last slot ends where the source's target is reached.

The points give a source its due to within a few slots. Slots too many stay out; missing ones follow at the end.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.rows import named, version
from shelfcast.operators.ordering import number_within
from shelfcast.session import work_dir
from shelfcast.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
EPOCHS = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 4096
POINT_BITS = 40
CELLS = 4096


class Mixture(NamedTuple):
    """``documents``: every input row with its size and its source's size and target. ``schedule``: what stands where."""

    documents: DataFrame
    schedule: DataFrame


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder once and read back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def mixture_targets(sources: DataFrame, epochs: float = EPOCHS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``sources`` (one row each, with ``source_size`` and ``weight``) with ``target``, the words to take.

    Targets share ``epochs`` times all words by weight. None exceeds ``most_repeats`` times its source's
    size; what is cut there goes to the others by weight, until all fit.
    """
    cap = F.col("source_size") * most_repeats
    before = Window.orderBy(cap / F.col("weight"), "nth").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * epochs - F.coalesce(F.sum(cap).over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    # Sources are filled from the smallest size for their weight on; the first that isn't full sets the level for the rest.
    share = sources.withColumns({"cap": cap, "level": left / weight_left})
    full = F.col("cap") <= F.col("level") * F.col("weight")
    level = F.min(F.when(~full, F.struct((F.col("cap") / F.col("weight")).alias("at"), "nth", "level"))).over(everything)["level"]
    return share.withColumn("target", F.when(full, F.col("cap")).otherwise(level * F.col("weight")).cast("double")).drop("cap", "level")


def laid_out(sized: DataFrame) -> DataFrame:
    """``sized`` with ``start``: the words of the same source before each document, in shuffled order.

    A source is cut over many tasks: each adds up its own stretch, and the stretches' totals are added after.
    """
    order = ["nth", "draw", "id", "version"]
    ranged = (sized.withColumn("draw", F.xxhash64("id", "version"))
              .repartitionByRange(int(sized.sparkSession.conf.get("spark.sql.shuffle.partitions")), *order)
              .sortWithinPartitions(*order).drop("draw").withColumns({"part": F.spark_partition_id(), "start": F.col("size")}))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            nth, size = batch["nth"].to_numpy(), batch["size"].to_numpy()
            start = np.cumsum(size) - size
            first = np.flatnonzero(np.diff(nth, prepend=nth[0] - 1))
            base = start[first] - np.where(nth[first] == last, total, 0)
            start = start - np.repeat(base, np.diff(np.append(first, len(nth))))
            last, total = nth[-1], start[-1] + size[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(start)], schema=batch.schema)

    added = kept(ranged.mapInArrow(add_up, ranged.schema), "mixture")
    before = Window.partitionBy("nth").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = added.groupBy("nth", "part").agg(F.sum("size").alias("n")).select(
        "nth", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return added.join(offsets, ["nth", "part"]).withColumn("start", F.col("start") + F.col("offset")).drop("part", "offset")


def point(i: Column) -> Column:
    """The van der Corput point of a number below 2 ** 40: its binary digits mirrored at the point."""
    return F.conv(F.reverse(F.lpad(F.bin(i), POINT_BITS, "0")), 2, 10).cast("double") / float(1 << POINT_BITS)


def slots(targets: DataFrame, block_words: int) -> DataFrame:
    """The schedule's ``slot`` numbers with the source (``nth``) and its block that each takes, up to word ``stop``."""
    size, goal = F.col("source_size"), F.floor("target")
    rest = goal % size
    due = targets.where((size > 0) & (goal > 0)).select(
        "nth", "source_size", F.ceil(size / block_words).alias("blocks"), rest.alias("rest"),
        (F.floor(goal / size) * F.ceil(size / block_words) + F.ceil(rest / block_words)).alias("due"))
    total = due.agg(F.sum("due")).first()[0] or 0
    to = F.sum("due").over(Window.orderBy("nth"))
    due = due.withColumn("to", to).checkpoint()
    low, high = (F.col("to") - F.col("due")) / F.lit(float(max(total, 1))), F.col("to") / F.lit(float(max(total, 1)))
    cells = due.select("nth", low.alias("low"), high.alias("high"), F.explode(F.sequence(
        F.floor(low * CELLS), F.floor(high * CELLS))).alias("cell"))
    points = due.sparkSession.range(total).select(F.col("id").alias("slot"), point(F.col("id")).alias("point")).withColumn(
        "cell", F.floor(F.col("point") * CELLS))
    drawn = points.join(cells, "cell").where("low <= point AND point < high").select("slot", "nth")
    ranked = number_within(drawn, ["nth"], ["slot"], "rank")
    met = ranked.groupBy("nth").agg(F.max("rank").alias("met"))
    late = due.join(met, "nth", "left").where(F.coalesce("met", F.lit(0)) < F.col("due")).select(
        "nth", F.explode(F.sequence(F.coalesce("met", F.lit(0)) + 1, F.col("due"))).alias("rank"), "to")
    every = ranked.unionByName(late.select((F.lit(total) + F.col("to") - F.col("rank")).alias("slot"), "nth", "rank"))
    nth_block = (F.col("rank") - 1) % F.col("blocks")
    last = (F.col("rank") == F.col("due")) & (F.col("rest") > 0)
    return every.join(due, "nth").where("rank <= due").select(
        "slot", "nth", nth_block.alias("block"),
        F.when(last, F.col("rest")).otherwise(F.least((nth_block + 1) * block_words, "source_size")).alias("stop"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, epochs: float = EPOCHS, most_repeats: int = MOST_REPEATS,
                  block_words: int = BLOCK_WORDS, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> Mixture:
    """A mixture of ``epochs`` times all words, by ``weights`` given to the sources in order of their names, over and over.

    ``schedule`` holds one row for each document, or part of one, in a slot: ``slot``, ``id``, ``version`` (a hash
    of the text), ``first_word``, ``n_words`` and ``start``, by which a slot's rows are in order. ``documents`` has ``id``,
    ``version``, ``nth`` (its source), ``size`` in words, ``start``, ``source_size`` and ``target``.

    A null source is a source of its own, the last one. Null texts and texts without words have size 0 and are in no
    slot. Repeated rows are documents of their own. Long texts run on over several blocks. The same documents
    always give the same schedule, however they are partitioned.
    """
    sized = kept(docs.select(named(id_col).alias("id"), version(named(text_col)).alias("version"), named(source_col).cast("string").alias("source"),
                             F.coalesce(F.regexp_count(named(text_col), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")), "sizes")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("nth", F.row_number().over(by_name))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("nth") - 1) % len(weights))
    targets = kept(mixture_targets(sources.withColumn("weight", weight), epochs, most_repeats), "targets")
    numbered = sized.join(targets.select(F.col("source").alias("name"), "nth"), F.col("source").eqNullSafe(F.col("name")))
    placed = laid_out(numbered.select("nth", "id", "version", "size"))
    end = F.col("start") + F.col("size")
    pieces = placed.where("size > 0").withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))))
    begin = F.greatest("start", F.col("block") * block_words)
    n_words = F.least(end, "stop") - begin
    schedule = pieces.join(slots(targets, block_words), ["nth", "block"]).where(n_words > 0).select(
        "slot", "nth", "id", "version", "start", (begin - F.col("start")).alias("first_word"), n_words.alias("n_words"))
    return Mixture(placed.join(targets.select("nth", "source_size", "target"), "nth"), schedule)


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mixture takes, beside its source's size and target."""
    mixture = mix_documents(read_table(spark, data_dir, "documents"))
    taken = mixture.schedule.groupBy("nth", "start").agg(F.sum("n_words").alias("taken")).withColumnRenamed("start", "from")
    # A text without words starts where the next one does, but has no part in it.
    start = F.when(F.col("size") > 0, F.col("start"))
    return mixture.documents.withColumn("from", start).join(taken, ["nth", "from"], "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))
