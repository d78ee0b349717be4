"""Language identification by words first, character n-grams second.

A word seen in training scores its log frequency in each language. An unseen word backs off: the mean
over its longest known character n-grams, trying lengths 4, 3, 2, then 1. The scores of all words of the
text add up, and the best language's share of the likelihood is the score of the prediction.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.rows import named
from shelfcast.sources.tables import read_table

UNDETERMINED = "und"
LONGEST_GRAM = 4
DOCS_PER_LANGUAGE = 1000
SAMPLE_PARTS = 64
LEAST_COUNT = 3
CACHED_WORDS = 300_000
WORDS = re.compile(r"[^\W\d_]+")
LETTERS = regex.compile(r"\p{L}+")


class LanguageModel:
    """Log frequencies in each language of words (size 0) and of character n-grams."""

    def __init__(self, languages: list[str], counts: pd.DataFrame) -> None:
        """``counts``: columns size (0: a whole word), entry, lang, n."""
        self.languages = sorted(languages)
        self.entries: dict[int, dict[str, tuple[float, ...]]] = {size: {} for size in range(LONGEST_GRAM + 1)}
        for size, own in counts.groupby("size"):
            wide = own.pivot_table(index="entry", columns="lang", values="n", aggfunc="sum", fill_value=0).reindex(
                columns=self.languages, fill_value=0)
            frequency = wide.to_numpy(dtype=float) + 0.5
            self.entries[int(size)] = dict(zip(wide.index, map(tuple, np.log(frequency / frequency.sum(axis=0)))))

    def word(self, word: str) -> tuple[float, ...]:
        """The score of one lower-case word in each language; equal where nothing of it is known."""
        if known := self.entries[0].get(word):
            return known
        padded = f" {word} "
        for size in range(LONGEST_GRAM, 0, -1):
            get = self.entries[size].get
            if found := [g for i in range(len(padded) - size + 1) if (g := get(padded[i:i + size]))]:
                return tuple([sum(scores) / len(found) for scores in zip(*found)])
        return (0.0,) * len(self.languages)


class Reader:
    """Scores texts, keeping the scores of words met before in one growing table of bounded size."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.model.languages)))

    def place(self, word: str) -> int:
        at = self.places[word] = len(self.places)
        if at == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[at] = self.model.word(word)
        return at

    def predict(self, text: str | None) -> tuple[str, float]:
        words = WORDS.findall(text.lower()) if text else []
        if not all(map(str.isalpha, words)):  # signs such as ² or ½ count as parts of words there
            words = LETTERS.findall(text.lower())
        if not words or not self.model.languages:
            return UNDETERMINED, 0.0
        if len(self.places) > CACHED_WORDS:
            self.clear()
        known = self.places
        at = [known[w] if w in known else self.place(w) for w in words]
        total = self.scores[at].sum(axis=0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def fit_languages(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Counts words and n-grams in up to ``docs_per_language`` texts of each language, picked by id hash.

    Rows without a text or language teach nothing. The model keeps entries seen ``LEAST_COUNT`` times, so
    its size is bounded by the sample and it can travel to every task.
    """
    rows = labelled.select(named(id_col).alias("id"), named(text_col).alias("text"), named(lang_col).alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL")
    picked = rows.select("id", "lang", F.pmod(F.hash("id"), F.lit(SAMPLE_PARTS)).alias("part"))
    for group in (["lang", "part"], ["lang"]):  # the first of each part hold the first of all, and a bounded number is left to rank
        order = Window.partitionBy(*group).orderBy(F.xxhash64("id"), "id")
        picked = picked.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= docs_per_language)
    sample = rows.join(F.broadcast(picked.select("id", "lang").distinct()), ["id", "lang"])
    letters = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    words = sample.select("lang", F.explode(letters).alias("entry")).groupBy("lang", "entry").agg(F.count(F.lit(1)).alias("n"))
    padded = F.concat(F.lit(" "), F.col("entry"), F.lit(" "))
    grams = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(LONGEST_GRAM)), lambda size: F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length(padded) - size + 1, F.lit(1))),
        lambda i: F.struct(size.alias("size"), F.substr(padded, i, size).alias("entry")))))
    parts = words.select("lang", "n", F.explode(grams).alias("g")).groupBy("lang", "g.size", "g.entry").agg(F.sum("n").alias("n"))
    counts = words.select("lang", F.lit(0).alias("size"), "entry", "n").unionByName(parts).where(F.col("n") >= LEAST_COUNT)
    found = counts.toPandas()
    return LanguageModel(sorted(found["lang"].unique()), found)


def identify(text: Column, model: LanguageModel) -> Column:
    """The predicted language and its score (0 to 1); ``und`` and 0 for texts that are null or have no letter."""
    @F.pandas_udf("lang string, score double")
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = Reader(model)
        for batch in batches:
            yield pd.DataFrame([reader.predict(t) for t in batch], columns=["lang", "score"])
    # Marked so, Spark doesn't predict anew wherever the result is used, as in a filter.
    return languages.asNondeterministic()(text)


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of the documents, by checksum of the id, that models never learn from."""
    return F.crc32(named(id_col).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), identify(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))
