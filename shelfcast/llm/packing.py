"""Packing of documents into training sequences of a fixed length.

Pieces go, longest first, to the sequence with the least room that still holds them (best fit). A
sequence refuses a piece from a source or a duplicate cluster it already has: every sequence carries one
bitmap of each, and the search walks up the sequences ordered by room until one fits and agrees.

Pieces are dealt by hash into groups of a few thousand and each group is packed on its own, so no task
sees more than its group; what is lost is the room in the last few sequences of each group.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.near_duplicates import text_classes, text_node
from shelfcast.llm.rows import named, version
from shelfcast.sources.tables import read_table

SEQUENCE_CHARS = 8192
GROUP_PIECES = 4096


def best_fit(pieces: Iterable[tuple[int, int, int]], capacity: int) -> list[int]:
    """The sequence of each (length, source bit, cluster bit), in the order given; bits of 0 conflict with none."""
    room: list[tuple[int, int]] = []
    sources: list[int] = []
    clusters: list[int] = []
    placed = []
    for length, source, cluster in pieces:
        at = bisect_left(room, (length, 0))
        while at < len(room) and (sources[room[at][1]] & source or clusters[room[at][1]] & cluster):
            at += 1
        if at < len(room):
            left, sequence = room.pop(at)
        else:
            left, sequence = capacity, len(sources)
            sources.append(0)
            clusters.append(0)
        sources[sequence] |= source
        clusters[sequence] |= cluster
        insort(room, (left - length, sequence))
        placed.append(sequence)
    return placed


def _bits(values: pd.Series) -> list[int]:
    """A bit for each value that occurs more than once; values seen once, and nulls, cannot conflict."""
    found = Counter(values.dropna())
    bit = {v: 1 << i for i, v in enumerate(sorted(v for v, n in found.items() if n > 1))}
    return [0 if pd.isna(v) else bit.get(v, 0) for v in values]


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_CHARS, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", classes: DataFrame | None = None) -> DataFrame:
    """Sequences of at most ``capacity`` characters holding every text whole or in pieces.

    Returns ``sequence_id``, ``n_chars``, ``text`` (the pieces one after another) and the arrays
    ``doc_ids``, ``starts`` and ``lengths``, which tell where each piece comes from. A longer text is cut
    into pieces of ``capacity`` and a rest. Equal texts are duplicates, and so are those of one class if
    ``classes`` names them (``member`` and ``root``, see ``near_duplicates.text_classes``). Null and empty
    texts are pieces of length 0; a null source conflicts with none; repeated rows are duplicates.
    """
    text = F.coalesce(named(text_col), F.lit(""))
    whole = docs.select(named(id_col).alias("id"), version(text).alias("version"), text.alias("text"),
                        named(source_col).cast("string").alias("source"),
                        F.xxhash64(text_node(text)).alias("cluster"))
    n_pieces = F.greatest(F.ceil(F.char_length("text") / capacity), F.lit(1)).cast("int")
    total = whole.agg(F.sum(n_pieces)).first()[0] or 0
    groups = max(1, math.ceil(total / GROUP_PIECES))
    group = F.pmod(F.xxhash64("id", "version", "nth"), F.lit(groups)).alias("group")
    pieces = whole.select("*", F.explode(F.sequence(F.lit(0), n_pieces - 1)).alias("nth")).select(
        "id", "source", "cluster", (F.col("nth") * capacity).alias("start"),
        F.substr("text", F.col("nth") * capacity + 1, F.lit(capacity)).alias("piece"), group)
    kind = whole.schema["id"].dataType.simpleString()

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(length=rows["piece"].map(len)).sort_values(["length", "id", "start"], ascending=[False, True, True])
        rows["sequence"] = best_fit(zip(rows["length"], _bits(rows["source"]), _bits(rows["cluster"])), capacity)
        by = rows.groupby("sequence", sort=True)
        out = by.agg(n_chars=("length", "sum"), text=("piece", "".join), doc_ids=("id", list),
                     starts=("start", list), lengths=("length", list)).reset_index()
        out["sequence_id"] = (int(key[0]) << 32) + out["sequence"]
        return out[["sequence_id", "n_chars", "text", "doc_ids", "starts", "lengths"]]

    schema = f"sequence_id bigint, n_chars int, text string, doc_ids array<{kind}>, starts array<int>, lengths array<int>"
    if classes is None:
        return pieces.groupBy("group").applyInPandas(fill, schema)

    def fill_apart(key: tuple, rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        found = dict(zip(known["held"], known["class"]))
        return fill(key, rows.assign(cluster=[found.get(c, c) for c in rows["cluster"]]))

    # Texts move once, with their pieces. The classes of several texts follow them to their groups without the texts.
    several = classes.groupBy("root").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("root")
    known = classes.join(several, "root").select(F.xxhash64("member").alias("cluster"), F.xxhash64("root").alias("class"))
    known = (whole.select("id", "version", "cluster", n_pieces.alias("n")).join(known, "cluster")
             .select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("nth")).select(F.col("cluster").alias("held"), "class", group).distinct())
    return pieces.groupBy("group").cogroup(known.groupBy("group")).applyInPandas(fill_apart, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences, near copies in different ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return pack_documents(docs, classes=text_classes(docs))
