"""Removal of line passages that already stand earlier in the corpus.

Every three consecutive lines of a document form a window; windows overlap. A window whose hash occurs
more than once keeps its first occurrence (lowest id, then place) and marks the lines of every later one.
Marked lines are merged per document and cut. Where a later window overlaps its own first occurrence, as
in a run of equal lines, only the lines beyond the first occurrence go, so each line's first copy stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.rows import named, pack, unpack, version, without
from shelfcast.session import ensure_checkpoint_dir
from shelfcast.sources.tables import read_table

WINDOW = 3


def line_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per window of three lines: ``id``, ``version``, ``at`` (first line) and a 96-bit hash.

    Windows of blank lines alone hold no text and are left out.
    """
    lines = docs.select(named(id_col).alias("id"), version(named(text_col)).alias("version"),
                        F.split(named(text_col), "\n").alias("lines")).where(F.size("lines") >= WINDOW)

    def window(i):
        return [F.get("lines", i + k) for k in range(WINDOW)]

    starts = F.sequence(F.lit(0), F.size("lines") - WINDOW)
    hashes = F.transform(starts, lambda i: F.when(
        F.trim(F.concat(*window(i))) != "",
        F.struct(F.xxhash64(*window(i)).alias("h1"), F.hash(*window(i)).alias("h2"))))
    return (lines.select("id", "version", F.posexplode(hashes).alias("at", "w"))
            .where("w IS NOT NULL").select("id", "version", "at", "w.h1", "w.h2"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document (``id``, ``version``) with later copies: the 0-based ``lines`` they cover."""
    windows = line_windows(docs, id_col, text_col)
    place = F.struct("id", "version", "at")
    first = (windows.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
             .where("n > 1").drop("n"))
    # As a table of its own the repeated windows join with an exchange on both sides, which lets
    # adaptive execution split a window that thousands of documents share.
    ensure_checkpoint_dir(docs.sparkSession)
    first = first.checkpoint()
    later = windows.join(first, ["h1", "h2"]).where(~place.eqNullSafe(F.col("first")))
    own = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("version") == F.col("first.version"))
    begin = F.when(own, F.greatest(F.col("at"), F.col("first.at") + WINDOW)).otherwise(F.col("at"))
    covered = later.select("id", "version", F.explode(F.sequence(begin, F.col("at") + WINDOW - 1)).alias("line"))
    return covered.groupBy("id", "version").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without later copies of line passages, and ``removed_lines``, how many lines went.

    All rows stay. A null text stays null, texts under three lines stay as they are, and a text that
    only repeats earlier ones becomes empty. Rows equal in id and text are one document listed twice,
    and neither copy counts as a repeat of the other.
    """
    covered = repeated_lines(docs, id_col, text_col).withColumnsRenamed({"id": "cut_id", "version": "cut_version"})
    rows = pack(docs, id=named(id_col), version=version(named(text_col)))
    joined = rows.join(covered, F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("version") == F.col("cut_version")), "left")
    parts = joined.withColumn("parts", F.when(F.col("lines").isNotNull(), F.split(F.col("row").getField(text_col), "\n")))
    text = F.when(F.col("lines").isNull(), F.col("row").getField(text_col)).otherwise(
        without(F.col("parts"), F.col("lines"), "\n"))
    return unpack(parts, docs.columns, {
        text_col: text, "removed_lines": F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines"))})


def line_deduped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with later copies of line passages removed."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
