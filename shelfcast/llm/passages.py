"""Passages of a document that an earlier document already holds, found even if words were changed.

Seeds are hashes of four words: those in the lowest quarter of all values, and where a text has none for
sixteen places on end, as in a short loop, the smallest of these. So any 19 words two texts share give them
a common seed. Each seed points to the document that holds it first. So does each run of
two, five or ten seeds that are found in several documents, unless one document is the first to hold every
seed of it: a passage whose parts stand in different earlier documents still finds one that holds them
together. A document's seeds that point to one source are chained in order of both texts; a Fenwick tree
finds the best predecessor of each in logarithmic time, with a cost for the words skipped. Chains are then
aligned on the words of both texts: their ends are extended word by word and what lies between is compared
by longest common subsequence.

No pairs within a group of copies are formed: everything refers to the first holder of its seeds or runs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.near_duplicates import shingles
from shelfcast.llm.rows import named, pack, unpack, version, without, words
from shelfcast.session import ensure_checkpoint_dir
from shelfcast.sources.tables import read_table

SEED_WORDS = 4
SEED_SHARE = 4
SEED_WINDOW = 16
RUNS = (2, 5, 10)
LEAST_WORDS = 50
LEAST_IDENTITY = 0.7
GAP_COST = 0.1
REACH = 50


@F.pandas_udf(T.StructType([T.StructField("seed", T.ArrayType(T.LongType())), T.StructField("at", T.ArrayType(T.IntegerType()))]))
def pick_seeds(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """The seeds of each text, with their places."""
    def pick(word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = shingles(word_hashes, SEED_WORDS)
        at = np.flatnonzero(hashes < np.uint64(2 ** 64 // SEED_SHARE))
        ends = np.concatenate([[-1], at, [len(hashes)]])
        more = [at]
        for gap in np.flatnonzero(np.diff(ends) > SEED_WINDOW):
            start = ends[gap] + 1
            windows = np.lib.stride_tricks.sliding_window_view(hashes[start:ends[gap + 1]], SEED_WINDOW)
            more.append(np.unique(windows.argmin(axis=1) + np.arange(len(windows))) + start)
        at = np.sort(np.concatenate(more))
        return hashes[at].view(np.int64), at.astype(np.int32)
    for batch in batches:
        yield pd.DataFrame([pick(w) for w in batch], columns=["seed", "at"])


def runs_of(at: np.ndarray, seed: np.ndarray, holder: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of runs of seeds, where each starts, and the steps between up to eight of its seeds, eight bits each.

    ``holder`` and ``there`` say which document holds a seed first, and where. Runs that this document holds
    in the same order are left out, as their seeds already lead to it; so are runs that repeat a seed.
    """
    near = np.diff(at) < 128
    apart = np.diff(there)
    together = (np.diff(holder) == 0) & (apart > 0) & (apart < 256)
    found = [(np.zeros(0, np.int64),) * 3]
    for length in RUNS:
        if len(at) < length:
            break
        def over(x: np.ndarray, width: int) -> np.ndarray:
            return np.lib.stride_tricks.sliding_window_view(x, width)
        kept = np.flatnonzero(over(near, length - 1).all(axis=1) & ~over(together, length - 1).all(axis=1))
        kept = kept[(np.diff(np.sort(over(seed, length)[kept], axis=1), axis=1) != 0).all(axis=1)]
        steps = np.diff(over(at, length)[kept][:, ::-(-length // 8)], axis=1)
        steps = (steps << np.arange(0, 8 * steps.shape[1], 8)).sum(axis=1)
        found.append((shingles(seed, length)[kept].view(np.int64), at[kept], steps))
    return tuple(np.concatenate(x) for x in zip(*found))


@F.pandas_udf(T.StructType([T.StructField(n, T.ArrayType(T.LongType())) for n in ("seed", "at", "steps")]))
def pick_runs(at: pd.Series, seed: pd.Series, holder: pd.Series, there: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([runs_of(*x) for x in zip(at, seed, holder, there)], columns=["seed", "at", "steps"])


def every_seed(matches: np.ndarray, steps: np.ndarray, source_steps: np.ndarray) -> np.ndarray:
    """The matches of the seeds of matching runs, given those of their first seeds."""
    found = [matches]
    while len(matches):
        on = (steps & 255) > 0
        matches, steps, source_steps = matches[on], steps[on], source_steps[on]
        matches = matches + ((steps & 255) << 32) + (source_steps & 255)
        steps, source_steps = steps >> 8, source_steps >> 8
        found.append(matches)
    return np.concatenate(found)


def chain(matches: np.ndarray) -> list[list[int]]:
    """Chains of matches as [first, last, source first, source last, more]; no match is used twice.

    ``matches`` hold a place in the text in the upper and one in the source in the lower 32 bits. Text that
    goes round in a short loop matches the source's first round again and again: it is one chain, its
    first round, and ``more`` says how many words the loop goes on for.
    """
    matches = np.unique(matches)
    here, there = (matches >> 32).tolist(), (matches & 0xFFFFFFFF).tolist()
    rank = {place: i + 1 for i, place in enumerate(sorted(set(there)))}
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(rank) + 1)
    total, before = [], []
    waiting: list[tuple[int, float, int]] = []
    for i, (a, b) in enumerate(zip(here, there)):
        if i and a != here[i - 1]:  # matches at one place cannot follow each other
            for at, value, match in waiting:
                while at < len(tree):
                    tree[at] = max(tree[at], (value, match))
                    at += at & -at
            waiting = []
        best, at = (float("-inf"), -1), rank[b] - 1
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (a + b)
        total.append(SEED_WORDS + max(gain, 0.0))
        before.append(best[1] if gain > 0 else -1)
        waiting.append((rank[b], total[i] + GAP_COST * (a + b), i))
    used, found, rounds, copies = set(), [], [], Counter(there)
    for last in sorted(range(len(here)), key=lambda i: -total[i]):
        first = at = last
        length = 0
        while at >= 0 and at not in used:
            used.add(at)
            first, at, length = at, before[at], length + 1
        span = [here[first], here[last], there[first], there[last], 0]
        if copies[there[last]] > 1 and here[last] - here[first] < LEAST_WORDS:
            rounds.append(span)
        elif length > 1 and here[last] - here[first] + SEED_WORDS + 2 * REACH >= LEAST_WORDS:
            found.append(span)
    end = None
    for span in sorted(rounds):
        if end is not None and span[0] <= end + LEAST_WORDS:
            found[-1][4] += max(span[1] - end, 0)
            end = max(end, span[1])
        else:
            found.append(span)
            end = span[1]
    return found


@F.pandas_udf(T.BinaryType())
def four_bytes_a_word(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The lower half of each word's hash, four bytes a word, so a part of a long text is cheap to take."""
    for batch in batches:
        yield batch.map(lambda w: w.astype(np.int32).tobytes())


@F.pandas_udf(T.ArrayType(T.ArrayType(T.IntegerType())))
def chains(matches: pd.Series, steps: pd.Series, source_steps: pd.Series) -> pd.Series:
    return pd.Series([chain(every_seed(*x)) for x in zip(matches, steps, source_steps)], dtype=object)


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit per word of ``b``."""
    places: dict[int, int] = {}
    for i, word in enumerate(b):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(b)) - 1
    free = every
    for word in a:
        taken = free & places.get(word, 0)
        free = ((free + taken) | (free - taken)) & every
    return len(b) - free.bit_count()


def extension(a: np.ndarray, b: np.ndarray) -> int:
    """How many words to go on for: as far as equal words outweigh changed ones three to one."""
    n = min(len(a), len(b))
    gain = np.cumsum(np.where(a[:n] == b[:n], 1, -3))
    return int(gain.argmax()) + 1 if n and gain.max() > 0 else 0


def align(a: np.ndarray, b: np.ndarray, a_core: tuple[int, int], b_core: tuple[int, int]) -> tuple[int, int, float]:
    """Words to add before and after a chain, and the share of words that both sides then have in common.

    ``a`` and ``b`` are the words around the chain; the cores are where it starts and ends in them.
    """
    left = extension(a[:a_core[0]][::-1], b[:b_core[0]][::-1])
    right = extension(a[a_core[1]:], b[b_core[1]:])
    mine, other = (x[core[0] - left:core[1] + right].tolist() for x, core in ((a, a_core), (b, b_core)))
    return left, right, common_words(mine, other) / max(len(mine), len(other))


@F.pandas_udf(T.StructType([T.StructField("left", T.IntegerType()), T.StructField("right", T.IntegerType()),
                            T.StructField("identity", T.DoubleType())]))
def aligned(a: pd.Series, b: pd.Series, first: pd.Series, last: pd.Series, source_first: pd.Series,
            source_last: pd.Series) -> pd.DataFrame:
    def core(start: int, end: int) -> tuple[int, int]:
        before = min(start, REACH)
        return before, before + end - start + SEED_WORDS
    return pd.DataFrame([align(np.frombuffer(x, np.int32), np.frombuffer(y, np.int32), core(f, l), core(g, m))
                         for x, y, f, l, g, m in zip(a, b, first, last, source_first, source_last)],
                        columns=["left", "right", "identity"])


def version_of(place: str) -> Column:
    return F.shiftright(place, 32).cast("int")


def with_source(seeds: DataFrame) -> DataFrame:
    """The seeds that several documents hold, with the first place that holds them."""
    rest = [c for c in seeds.columns if c not in ("id", "seed")]
    # Dealt by seed once, for finding the first holders and for joining them: the seeds are most of what is shuffled.
    dealt = seeds.repartition("seed")
    first = (dealt.groupBy("seed").agg(
        F.min(F.struct("id", *rest)).alias("first"), F.max("id").alias("last_id"),
        F.min(version_of("place")).alias("low"), F.max(version_of("place")).alias("high"))
        .where(~F.col("first.id").eqNullSafe(F.col("last_id")) | (F.col("low") != F.col("high")))
        .select("seed", *[F.col(f"first.{c}").alias(f"source_{c}") for c in ("id", *rest)]))
    return dealt.join(first, "seed")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per passage of at least 50 words that a document shares with an earlier one (lower id).

    Returns ``id``, ``version``, ``first_word`` (0-based), ``n_words``, ``source_id``, ``source_first_word`` and
    ``identity`` (0.7 to 1). Case and the kind of white space do not count. Repeats within one document
    and texts under 50 words are left alone; rows equal in id and text are one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(named(id_col).alias("id"), version(named(text_col)).alias("version"),
                        F.transform(words(named(text_col)), lambda w: F.xxhash64(w)).alias("words")).where(
        F.size("words") >= LEAST_WORDS)
    # The version and the place in the text share one number: the seeds are most of what is shuffled.
    picked = texts.select("id", "version", pick_seeds("words").alias("s"))
    seeds = picked.select("id", "version", F.explode(F.arrays_zip("s.seed", "s.at")).alias("s")).select(
        "id", (F.shiftleft(F.col("version").cast("bigint"), 32) + F.col("s.at")).alias("place"), "s.seed")

    def at(place: str):
        return F.col(place).bitwiseAND(0xFFFFFFFF)

    single = with_source(seeds).checkpoint()
    in_order = F.sort_array(F.collect_list(F.struct(
        at("place").alias("at"), "seed", F.xxhash64("source_id", version_of("source_place")).alias("holder"),
        at("source_place").alias("there"))))
    runs = (single.groupBy("id", version_of("place").alias("version")).agg(in_order.alias("s"))
            .select("id", "version", pick_runs("s.at", "s.seed", "s.holder", "s.there").alias("s"))
            .select("id", "version", F.explode(F.arrays_zip("s.seed", "s.at", "s.steps")).alias("s"))
            .select("id", (F.shiftleft(F.col("version").cast("bigint"), 32) + F.col("s.at")).alias("place"), "s.seed", "s.steps").checkpoint())
    elsewhere = ~(F.col("id").eqNullSafe(F.col("source_id")) & (version_of("place") == version_of("source_place")))
    pair = ["id", "version", "source_id", "source_version"]
    none = F.lit(0).cast("bigint")
    matched = (single.withColumns({"steps": none, "source_steps": none}).unionByName(with_source(runs)).where(elsewhere)
               .groupBy("id", version_of("place").alias("version"), "source_id", version_of("source_place").alias("source_version"))
               .agg(F.collect_list(F.struct((F.shiftleft(at("place"), 32) + at("source_place")).alias("match"), "steps", "source_steps")).alias("m"))
               .where((F.size("m") > 1) | (F.get("m.steps", F.lit(0)) > 0)))
    chained = matched.select(*pair, F.explode(chains("m.match", "m.steps", "m.source_steps")).alias("c")).select(
        *pair, *[F.get("c", i).alias(n) for i, n in enumerate(["first", "last", "source_first", "source_last", "more"])]).checkpoint()

    def around(start: str, end: str):
        begin = F.greatest(F.col(start) - REACH, F.lit(0))
        return F.substring("held", 4 * begin + 1, 4 * (F.col(end) + SEED_WORDS + REACH - begin))

    held = texts.select(F.col("id").alias("held_id"), F.col("version").alias("held_version"),
                        four_bytes_a_word("words").alias("held"))
    mine = chained.join(held, F.col("id").eqNullSafe(F.col("held_id")) & (F.col("version") == F.col("held_version"))).select(
        *chained.columns, around("first", "last").alias("mine"))
    both = mine.join(held, F.col("source_id").eqNullSafe(F.col("held_id")) & (F.col("source_version") == F.col("held_version"))).select(
        *chained.columns, "mine", around("source_first", "source_last").alias("other")).repartition("id", "first", "source_first")
    # Dealt anew by chain, a document with many of them is aligned by many tasks.
    found = both.select(*chained.columns, aligned("mine", "other", "first", "last", "source_first", "source_last").alias("fit"))
    core = F.col("last") - F.col("first") + SEED_WORDS + F.col("fit.left")
    n_words = core + F.greatest("fit.right", "more")
    return found.where((core + F.col("fit.right") >= LEAST_WORDS) & (F.col("fit.identity") >= LEAST_IDENTITY)).select(
        "id", "version", (F.col("first") - F.col("fit.left")).alias("first_word"), n_words.alias("n_words"), "source_id",
        (F.col("source_first") - F.col("fit.left")).alias("source_first_word"), F.col("fit.identity").alias("identity")).distinct()


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with passages that an earlier document holds cut out of the text, and ``removed_words``.

    All rows stay; texts without such a passage, null ones among them, stay exactly as they are. White
    space after a removed word goes with it.
    """
    spans = (repeated_passages(docs, id_col, text_col).groupBy(F.col("id").alias("cut_id"), F.col("version").alias("cut_version"))
             .agg(F.collect_list(F.sequence("first_word", F.col("first_word") + F.col("n_words") - 1)).alias("spans")))
    rows = pack(docs, id=named(id_col), version=version(named(text_col)))
    joined = rows.join(spans, F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("version") == F.col("cut_version")), "left")
    text = F.col("row").getField(text_col)
    parts = joined.withColumns({
        "cut": F.array_distinct(F.flatten("spans")),
        "parts": F.when(F.col("spans").isNotNull(), F.regexp_extract_all(text, F.lit(r"\S+\s*"), F.lit(0)))})
    return unpack(parts, docs.columns, {
        text_col: F.when(F.col("spans").isNull(), text).otherwise(without(F.col("parts"), F.col("cut"), "")),
        "removed_words": F.when(F.col("spans").isNull(), 0).otherwise(F.size("cut"))})


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of at least 50 words that a document shares with an earlier one."""
    found = repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.withColumnRenamed("id", "doc_id").withColumnRenamed("source_id", "source_doc_id").drop("version")
