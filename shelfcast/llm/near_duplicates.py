"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A text's shingles are five consecutive words, weighted by 1 plus the logarithm of how often they occur. Each shingle sends
arrivals of a Poisson process with its weight as rate, each to a random register; a register keeps the
shingle that arrives first. A shingle stops once its next arrival is later than every register's, so the
work hardly grows with the text. Two texts agree in a register with the probability Jaccard similarity of
their weighted shingles. A text that repeats shingles gets a second signature with all weights 1, so texts
that differ only in how often they repeat something meet too; for any other text both are the same.

Equal texts are one node, whatever number of documents carry them. Nodes that share a band of registers
are candidates: in small buckets all pairs, in large ones everyone with the node that shares most bands
with others (the likely original), so a group of copies never costs the square of its size. Candidates are
verified by the Jaccard similarity of their whole sets of shingles, and linked ones form classes. Where a
large bucket then still holds several classes, its texts are compared across them if they share one of
their rarest shingles, as any two that are similar enough do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.rows import named, unpack, words
from shelfcast.operators.components import components
from shelfcast.session import ensure_checkpoint_dir
from shelfcast.sources.tables import read_table

SHINGLE = 5
THRESHOLD = 0.8
BANDS = 24
ROWS = 6
SMALL_BUCKET = 12
PARITY_WORDS = 8
SIGNED_WORDS = 1 << 16

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: spreads 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(word_hashes: np.ndarray, width: int = SHINGLE) -> np.ndarray:
    """A hash per ``width`` consecutive words; a shorter text is one shingle, an empty one has none."""
    hashes = word_hashes.astype(np.int64).view(np.uint64)
    n = max(len(hashes) - width + 1, min(len(hashes), 1))
    out = np.zeros(n, dtype=np.uint64)
    for k in range(min(width, len(hashes))):
        out = (out + hashes[k:k + n]) * _STEP
    return mix(out)


def signature(elements: np.ndarray, weights: np.ndarray, registers: int, owner: np.ndarray | int = 0, texts: int = 1) -> np.ndarray:
    """The element that reaches each register first, for each of ``texts`` in turn; ``owner`` says whose an element is."""
    first = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, dtype=np.uint64)
    owner = np.broadcast_to(owner, len(elements))
    draw, arrival = elements, np.zeros(len(elements))
    while len(elements):
        draw = mix(draw + _STEP)
        arrival = arrival - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / weights
        register = (mix(draw ^ _STEP) % np.uint64(registers)).astype(np.int64) + owner * registers
        better = np.flatnonzero(arrival < first[register])
        np.minimum.at(first, register[better], arrival[better])
        better = better[arrival[better] == first[register[better]]]
        winner[register[better]] = elements[better]
        going = arrival < first.reshape(texts, registers).max(axis=1)[owner]
        elements, weights, owner, draw, arrival = (x[going] for x in (elements, weights, owner, draw, arrival))
    return winner


def bands(sets: list[np.ndarray], weights: list[np.ndarray]) -> np.ndarray:
    """The hashes of all bands, one row for each set of weighted elements."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    rows = signature(np.concatenate(sets), np.concatenate(weights), BANDS * ROWS, owner, len(sets)).reshape(-1, BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = mix(key * _STEP + rows[:, :, i])
    return key.view(np.int64)


def keys_of(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The distinct band hashes of each text, given its word hashes."""
    counted = [np.unique(shingles(t), return_counts=True) for t in texts]
    keys = list(bands([e for e, _ in counted], [np.ones(len(e)) for e, _ in counted]))
    again = [i for i, (_, n) in enumerate(counted) if n.max() > 1]
    if again:
        weighted = bands([counted[i][0] for i in again], [1 + np.log(counted[i][1]) for i in again])
        for i, more in zip(again, weighted):
            keys[i] = np.union1d(keys[i], more)
    return keys


@F.pandas_udf(T.ArrayType(T.LongType()))
def band_keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The distinct hashes of all bands of the signatures of each text, given its word hashes; none for a text without words."""
    for batch in batches:
        out = pd.Series([np.zeros(0, dtype=np.int64)] * len(batch), dtype=object)
        waiting, n_words = [], 0
        for i, text in enumerate(batch):
            if text is not None and len(text):
                waiting.append(i)
                n_words += len(text)
            # Many short texts are signed together, as each step costs about the same for one as for all of them.
            if waiting and (n_words >= SIGNED_WORDS or i == len(batch) - 1):
                for at, keys in zip(waiting, keys_of([batch.iat[j] for j in waiting])):
                    out.iat[at] = keys
                waiting, n_words = [], 0
        yield out


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def shingle_set(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The distinct 32-bit hashes of all shingles."""
    for batch in batches:
        yield batch.map(lambda w: np.unique((shingles(w) >> np.uint64(32)).astype(np.uint32).view(np.int32)))


@F.pandas_udf(T.ArrayType(T.LongType()))
def parities(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """512 bits, each telling whether an odd number of the set's hashes falls on it.

    Two sets differ in at least as many hashes as their bits do.
    """
    n = 64 * PARITY_WORDS
    for batch in batches:
        yield batch.map(lambda held: np.packbits(np.bincount(held & (n - 1), minlength=n).astype(np.uint8) & 1).view(np.int64))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sets of distinct hashes."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


@F.pandas_udf(T.DoubleType())
def pair_similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([similarity(x, y) for x, y in zip(a, b)], dtype=float)


def candidates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs ``a``, ``b`` of nodes that share a band, from ``node`` and its ``keys``; and the large buckets."""
    rows = sketches.select("node", F.explode("keys").alias("key"))
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    crowd = rows.join(shared, "key").checkpoint()
    known = crowd.groupBy("node").agg(F.sum("n").alias("met"))
    large = crowd.where(F.col("n") > SMALL_BUCKET)
    leader = (large.join(known, "node").groupBy("key").agg(F.max(F.struct("met", "node")).alias("leader"))
              .select("key", "leader.node").withColumnRenamed("node", "a").checkpoint())
    led = large.join(leader, "key").select("a", F.col("node").alias("b"))
    small = crowd.where(F.col("n") <= SMALL_BUCKET).select("key", "node")
    met = small.withColumnRenamed("node", "a").join(small.withColumnRenamed("node", "b"), "key").where("a < b").select("a", "b")
    return led.unionByName(met).where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), large.select("key", "node")


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough."""
    both = (pairs.join(sets.withColumnsRenamed({"node": "a", "held": "held_a"}), "a")
            .join(sets.withColumnsRenamed({"node": "b", "held": "held_b"}), "b"))
    return both.where(pair_similarity("held_a", "held_b") >= THRESHOLD).select("a", "b")


def pairs_across_classes(large: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of nodes with different roots that may be similar, for all nodes of large buckets with several roots.

    No similar pair is left out. With all shingles in one order, rarest first, two sets that have at least
    n shingles in common share one even without the last n - 1 of each. At similarity t, n is at least t
    times the larger set and 2t / (1 + t) times the smaller one. Where two sets meet, what follows in both
    must still hold n shingles, and they may differ in at most (1 - t) / (1 + t) times the sum of their sizes.
    The join itself tests this on 512 bits a set, so it returns little more than the pairs that are similar.
    """
    rooted = large.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    mixed = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("key")
    nodes = rooted.join(mixed, "key").select("node", "root").distinct().join(sets, "node").checkpoint()
    bits = nodes.select("node", parities("held").alias("bits"))
    held = nodes.select("node", "root", F.size("held").alias("size"), F.explode("held").alias("shingle")).checkpoint()
    several = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    ranked = (held.join(several, "shingle").groupBy("node", "root", "size")
              .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("s")))

    def first(share: float):
        """How many of the shared shingles come before the last n - 1; the others are rarer still."""
        return F.greatest(F.size("s") - F.ceil(F.col("size") * share - 1e-6).cast("int") + 1, F.lit(0))

    rare = ranked.select("node", "root", "size", first(2 * THRESHOLD / (1 + THRESHOLD)).alias("early"),
                         F.size("s").alias("shared"), F.posexplode(F.slice("s.shingle", F.lit(1), first(THRESHOLD))).alias("at", "shingle"))
    rare = rare.select("node", "root", "size", "shingle", (F.col("at") < F.col("early")).alias("early"),
                       (F.col("shared") - F.col("at")).alias("left")).join(bits, "node").checkpoint()
    # Pairs within the root that most holders of a shingle have are never formed.
    main = (rare.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle")
            .agg(F.max(F.struct("n", "root")).alias("most"), F.count(F.lit(1)).alias("roots")).where("roots > 1")
            .select("shingle", F.col("most.root").alias("main")))
    marked = rare.join(main, "shingle").withColumn("other", F.col("root") != F.col("main")).drop("main").checkpoint()
    kept = ("node", "root", "size", "left", "bits", "other")
    smaller = marked.where("early").select("shingle", *[F.col(c).alias(f"{c}_a") for c in kept])
    larger = marked.select("shingle", *[F.col(c).alias(f"{c}_b") for c in kept])
    met = smaller.where("other_a").join(larger, "shingle").unionByName(
        smaller.where("NOT other_a").join(larger.where("other_b"), "shingle"))
    both = F.col("size_a") + F.col("size_b")
    apart = sum((F.bit_count(F.get("bits_a", F.lit(i)).bitwiseXOR(F.get("bits_b", F.lit(i)))) for i in range(PARITY_WORDS)), F.lit(0))
    return met.where((F.col("root_a") != F.col("root_b")) & (F.col("size_a") <= F.col("size_b"))
                     & (F.col("size_a") >= F.col("size_b") * THRESHOLD - 1e-6)
                     & (F.least("left_a", "left_b") >= both * (THRESHOLD / (1 + THRESHOLD)) - 1e-6)
                     & (apart <= both * ((1 - THRESHOLD) / (1 + THRESHOLD)) + 1e-6)).select(
        F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def text_node(text: Column) -> Column:
    """What stands for a text here: equal texts are one node."""
    return F.unhex(F.md5(text.cast("binary")))


def text_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each text ``member`` (see ``text_node``) its class: ``root``, one of its members, and ``class_id``, its lowest id."""
    ensure_checkpoint_dir(docs.sparkSession)
    node = text_node(named(text_col))
    hashes = F.transform(words(F.col("text")), lambda w: F.xxhash64(w))
    texts = docs.select(named(id_col).alias("id"), node.alias("node"), named(text_col).alias("text")).where("text IS NOT NULL")
    sketches = (texts.select("id", "node", band_keys(hashes).alias("keys")).groupBy("node")
                .agg(F.min("id").alias("id"), F.first("keys").alias("keys")).checkpoint())
    pairs, large = candidates(sketches)
    pairs = pairs.checkpoint()
    asked = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    chosen = asked.join(sketches.select("node", "id"), "node").withColumnsRenamed({"node": "chosen", "id": "chosen_id"})
    sets = (texts.join(chosen, (F.col("node") == F.col("chosen")) & F.col("id").eqNullSafe(F.col("chosen_id")))
            .select("node", shingle_set(hashes).alias("held")).groupBy("node").agg(F.first("held").alias("held"))).checkpoint()
    roots = components(similar_pairs(pairs, sets)).checkpoint()
    more = similar_pairs(pairs_across_classes(large, roots, sets), sets).checkpoint()
    if not more.isEmpty():
        def root_of(end: str) -> DataFrame:
            return roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
        joined = components(more.join(root_of("a"), "a", "left").join(root_of("b"), "b", "left").select(
            F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b"))).withColumnsRenamed({"node": "was", "root": "now"})
        single = joined.join(roots, F.col("was") == F.col("node"), "left_anti").select(F.col("was").alias("node"), F.col("now").alias("root"))
        roots = roots.join(joined, F.col("root") == F.col("was"), "left").select("node", F.coalesce("now", "root").alias("root")).unionByName(single)
    roots = roots.withColumnRenamed("node", "member")
    rooted = sketches.join(roots, F.col("node") == F.col("member"), "left").select(
        "node", "id", F.coalesce("root", "node").alias("root"))
    least = rooted.groupBy("root").agg(F.min("id").alias("class_id"))
    return rooted.join(least, "root").select(F.col("node").alias("member"), "root", "class_id").checkpoint()


def rows_with_classes(docs: DataFrame, id_col: str, text_col: str, columns: list[str] | None = None) -> DataFrame:
    """The packed rows with ``id``, ``node``, ``root`` (one for each class, null for a null text) and ``class_id``.

    Only ``columns`` are packed if given; without the text, rows are much cheaper to join.
    """
    carried = docs.select(named(id_col).alias("id"), text_node(named(text_col)).alias("node"), F.struct(
        *[named(c).alias(c) for c in (docs.columns if columns is None else columns)]).alias("row"))
    rows = carried.join(text_classes(docs, id_col, text_col), F.col("node") == F.col("member"), "left")
    return rows.withColumn("class_id", F.when(F.col("member").isNull(), F.col("id")).otherwise(F.col("class_id")))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``class_id``, the smallest id among the documents it is linked with, directly or not.

    Documents are linked if their texts are equal or their similarity is at least 0.8. Case and white
    space do not count. A null text, or one without a word, is alike only to texts equal to it; null texts
    are each alone. Rows with a null id get the smallest id of their class, if any has one.
    """
    return unpack(rows_with_classes(docs, id_col, text_col), docs.columns, {"class_id": F.col("class_id")})


def one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class: of those with its lowest id the one whose text, then whole row, hashes lowest.

    Rows listed twice are one class, and so are copies without an id. Rows with a null text all stay.
    """
    rows = rows_with_classes(docs, id_col, text_col).where(F.col("id").eqNullSafe(F.col("class_id")))
    # Rows without a class are told apart by a number of their own, as each is alone.
    alone = F.when(F.col("root").isNull(), F.monotonically_increasing_id())
    order = F.struct("node", F.xxhash64(*[F.col("row").getField(c) for c in docs.columns]))
    kept = rows.select("root", alone.alias("alone"), "row", order.alias("order")).groupBy("root", "alone").agg(
        F.min_by("row", "order").alias("row"))
    return unpack(kept, docs.columns, {})


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate class."""
    docs = read_table(spark, data_dir, "documents")
    return rows_with_classes(docs, "doc_id", "text", ["doc_id"]).select("row.doc_id", "class_id")
