"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept, does its whole work and is written as Parquet before the
next begins. All but the last return the columns of ``documents`` (doc_id, text, lang, source, n_chars).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import language, line_dedup, near_duplicates, packing, passages
from shelfcast.session import work_dir
from shelfcast.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5


def _with_text(docs: DataFrame) -> DataFrame:
    """The documents but for those whose text the stage before cut to nothing.

    A filter in the stage that cuts the texts would be moved ahead of the cutting and repeat it for every word.
    """
    return docs.where(F.col("text").isNull() | (F.length("text") > 0))


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters or of no clear language; fills in a missing language."""
    model = language.fit_languages(docs.where(~language.held_out()))
    if not model.languages:
        return docs
    found = docs.withColumn("found", language.identify(F.col("text"), model)).where(
        (F.col("found.lang") != language.UNDETERMINED) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE))
    return found.withColumn("lang", F.coalesce("lang", "found.lang")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts line passages that an earlier document holds; the next stage drops documents with nothing else."""
    return _measured(line_dedup.drop_repeated_lines(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate class, one with the lowest id."""
    return near_duplicates.one_of_each_class(_with_text(docs))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 50 words or more that an earlier document holds; the next stage drops documents with nothing else."""
    return _measured(passages.drop_repeated_passages(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return packing.pack_documents(_with_text(docs))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``sf_dir``; stages are kept in the session's shared folder."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
