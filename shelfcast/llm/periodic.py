"""Runs: stretches of a text in which the same words come round again and again.

A run has a smallest period, repeats it at least four times and cannot be extended. Every run holds a Lyndon
root, the smallest rotation of its period under one order of the words or the reverse order, and that root is
the longest Lyndon word that starts at its place. So the longest Lyndon words of all places under both orders
are the only candidates. Each is extended to both sides by how far the text agrees with itself one period on: a
common extension is the depth of the lowest common ancestor of two leaves in a suffix tree, the text's own to the
right and its reversal's to the left. Trees are built by Ukkonen's algorithm; an Euler tour of each answers
ancestor questions in constant time.

Any five words of a run stand there again one period on or back. Only stretches of words that come round so soon get
trees, so ordinary text costs little more than sorting.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.near_duplicates import shingles
from shelfcast.llm.rows import named, pack, unpack

LEAST_ROUNDS = 4
LEAST_WORDS = 6
FIVE = 5
BLOCK = 16
KEPT_WORDS = 2000


class SuffixTree:
    """The suffixes of ``symbols`` (numbers from 1), with constant-time common prefixes of any two."""

    def __init__(self, symbols: list[int]) -> None:
        self.size = len(symbols)
        self._build([*symbols, 0])
        self._tour()

    def _build(self, text: list[int]) -> None:
        """Ukkonen's algorithm: ``begin`` and ``end`` bound each node's edge in the text, node 0 is the root."""
        size, width = len(text), max(text) + 1
        begin, end, link = [0], [0], [0]
        down: dict[int, int] = {}
        node = edge = length = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            last = 0
            while waiting:
                if not length:
                    edge = i
                way = node * width + text[edge]
                child = down.get(way)
                if child is None:
                    down[way] = len(begin)
                    begin.append(i)
                    end.append(size)
                    link.append(0)
                    if last:
                        link[last] = node
                    last = node
                else:
                    first = begin[child]
                    span = end[child] - first
                    if length >= span:
                        edge += span
                        length -= span
                        node = child
                        continue
                    if text[first + length] == symbol:
                        length += 1
                        if last:
                            link[last] = node
                        break
                    middle = len(begin)
                    down[way] = middle
                    begin += (first, i)
                    end += (first + length, size)
                    link += (0, 0)
                    begin[child] = first + length
                    down[middle * width + symbol] = middle + 1
                    down[middle * width + text[first + length]] = child
                    if last:
                        link[last] = middle
                    last = middle
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self.width, self.down, self.begin, self.end = width, down, begin, end

    def _tour(self) -> None:
        """Walks around the tree in order of symbols, noting each inner node's depth whenever it is come back to.

        ``met`` tells how many notes there were when each suffix was met.
        """
        way = np.fromiter(self.down.keys(), dtype=np.int64, count=len(self.down))
        child = np.fromiter(self.down.values(), dtype=np.int64, count=len(self.down))
        order = np.argsort(way)
        parent = way[order] // self.width
        self.children, self.symbol = child[order], way[order] % self.width
        self.first = np.searchsorted(parent, np.arange(len(self.begin) + 1))
        child, first = self.children.tolist(), self.first.tolist()
        span = (np.array(self.end) - np.array(self.begin)).tolist()
        total = self.size + 1
        met: list[int] = [0] * total
        depths: list[int] = []
        note = depths.append
        path = [(first[0], first[1], 0)]
        while path:
            at, stop, depth = path.pop()
            while at < stop:
                node = child[at]
                at += 1
                below = depth + span[node]
                if first[node] == first[node + 1]:
                    met[total - below] = len(depths)
                    note(depth)
                else:
                    path.append((at, stop, depth))
                    at, stop, depth = first[node], first[node + 1], below
            if path:
                note(path[-1][2])
        self.met = np.array(met)
        self._index(np.array(depths, dtype=np.int32))

    def _index(self, depths: np.ndarray) -> None:
        """Least depths of any stretch of the tour: from both ends of each block, and over blocks by powers of two."""
        blocks = np.pad(depths, (0, -len(depths) % BLOCK), constant_values=np.iinfo(np.int32).max).reshape(-1, BLOCK)
        self.depths = blocks.ravel()
        self.from_left = np.minimum.accumulate(blocks, axis=1).ravel()
        self.from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        levels = [blocks.min(axis=1)]
        while 2 ** len(levels) <= len(blocks):
            half = 2 ** (len(levels) - 1)
            levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
        self.levels = np.zeros((len(levels), len(blocks)), dtype=np.int32)
        for k, level in enumerate(levels):
            self.levels[k, :len(level)] = level

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes from ``a`` and from ``b`` have in common; the places differ."""
        left, right = np.minimum(self.met[a], self.met[b]), np.maximum(self.met[a], self.met[b]) - 1
        low, high = left // BLOCK, right // BLOCK
        out = np.minimum(self.from_right[left], self.from_left[right])
        wide = np.flatnonzero(high - low > 1)
        if len(wide):
            i, j = low[wide] + 1, high[wide]
            k = np.frexp((j - i).astype(float))[1] - 1
            out[wide] = np.minimum(out[wide], np.minimum(self.levels[k, i], self.levels[k, j - (1 << k)]))
        same = np.flatnonzero(low == high)
        if len(same):
            at = left[same, None] + np.arange(BLOCK)
            inside = np.where(at <= right[same, None], self.depths[np.minimum(at, len(self.depths) - 1)], np.iinfo(np.int32).max)
            out[same] = inside.min(axis=1)
        return out

    def ranks(self) -> tuple[np.ndarray, np.ndarray]:
        """Each suffix's place among all of them, under the order of symbols and under its reverse.

        A suffix that another one begins with is the smaller one under both.
        """
        forward = np.empty(self.size + 1, dtype=np.int64)
        forward[np.argsort(self.met)] = np.arange(self.size + 1)
        child, first, symbol = self.children.tolist(), self.first.tolist(), self.symbol.tolist()
        span = (np.array(self.end) - np.array(self.begin)).tolist()
        backward, count, total = [0] * (self.size + 1), 0, self.size + 1
        path = [(0, 0)]
        while path:
            node, depth = path.pop()
            start, stop = first[node], first[node + 1]
            if start == stop:
                backward[total - depth] = count
                count += 1
                continue
            path += [(child[k], depth + span[child[k]]) for k in range(start + (symbol[start] == 0), stop)]
            if symbol[start] == 0:
                path.append((child[start], depth + span[child[start]]))
        return forward, np.array(backward)


def lyndon_lengths(rank: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word from each place: up to the next smaller suffix."""
    ranks = rank.tolist()
    size = len(ranks) - 1
    after = [size] * size
    for i in range(size - 2, -1, -1):
        j = i + 1
        while j < size and ranks[j] > ranks[i]:
            j = after[j]
        after[i] = j
    return np.array(after, dtype=np.int64) - np.arange(size)


def stretch_runs(words: np.ndarray) -> np.ndarray:
    """Rows of start, length and period of all runs of one stretch, by start, then period.

    Only which words are equal matters, not what they are, so many stretches share one pattern.
    """
    _, first, number = np.unique(words, return_index=True, return_inverse=True)
    pattern = (np.argsort(np.argsort(first)) + 1)[number].astype(np.int32).tobytes()
    return pattern_runs(pattern) if len(words) <= KEPT_WORDS else pattern_runs.__wrapped__(pattern)


@lru_cache(4096)
def pattern_runs(pattern: bytes) -> np.ndarray:
    symbols = np.frombuffer(pattern, dtype=np.int32)
    size = len(symbols)
    tree, back = SuffixTree(symbols.tolist()), SuffixTree(symbols[::-1].tolist())
    found = []
    for rank in tree.ranks():
        period = lyndon_lengths(rank)
        at = np.flatnonzero(period * LEAST_ROUNDS <= size)
        at = at[at + period[at] < size]
        period = period[at]
        right = tree.common(at, at + period)
        left = np.zeros_like(at)
        inner = at > 0
        left[inner] = back.common(size - at[inner], size - at[inner] - period[inner])
        found.append(np.stack([at - left, left + period + right, period], axis=1))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_ROUNDS * runs[:, 2])]
    return runs[np.unique(runs[:, 0] * (size + 1) + runs[:, 2], return_index=True)[1]]


def likely_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of all stretches that may hold runs; every run lies in one of them.

    Each five words of a run stand there again one period before or behind, and the run, so its stretch
    as well, is at least four periods long. Equal hashes count as equal words.
    """
    fives = shingles(words + 1, FIVE)
    ordered = np.sort(fives)
    if not (ordered[1:] == ordered[:-1]).any():
        return []
    order = np.argsort(fives, kind="stable")
    apart = np.where(fives[order][1:] == fives[order][:-1], np.diff(order), len(words))
    nearest = np.empty(len(fives), dtype=np.int64)
    nearest[order] = np.minimum(np.append(apart, len(words)), np.insert(apart, 0, len(words)))
    at = np.flatnonzero(nearest * LEAST_ROUNDS <= len(words))
    while len(at):
        first = np.flatnonzero(np.diff(at, prepend=-FIVE - 1) > FIVE)
        start, end = at[first], at[np.append(first[1:], len(at)) - 1] + FIVE
        fits = nearest[at] * LEAST_ROUNDS <= np.repeat(end - start, np.diff(np.append(first, len(at))))
        if fits.all():
            return [(i, j) for i, j in zip(start.tolist(), end.tolist()) if j - i >= LEAST_WORDS]
        at = at[fits]
    return []


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows of start, length and period of all runs of a text given as word numbers, by start, then period."""
    runs = [np.zeros((0, 3), dtype=np.int64)]
    for i, j in likely_stretches(words) if len(words) >= LEAST_WORDS else []:
        runs.append(stretch_runs(words[i:j]) + [i, 0, 0])
    runs = np.concatenate(runs)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def after_first_round(runs: np.ndarray, size: int) -> np.ndarray:
    """Which words some run contains behind its first period."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


@F.pandas_udf(T.StructType([T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN)),
                            T.StructField("collapsed", T.StringType())]))
def runs_and_rest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Each text's runs, and its words without the repeated rounds, joined by spaces."""
    def one(text: str | None) -> tuple[int, list[dict[str, int]], str]:
        words = (text or "").encode().split()
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        runs = find_runs(np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words)))
        kept = compress(words, ~after_first_round(runs, len(words))) if len(runs) else words
        found = [{"start": start, "length": length, "period": period} for start, length, period in runs.tolist()]
        return len(words), found, b" ".join(kept).decode()
    for batch in batches:
        yield pd.DataFrame([one(t) for t in batch], columns=["n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each run cut down to its first round, the ``runs`` found, and ``n_words``, how many words there were.

    ``runs`` holds start (word number from 0), length and period in words, by start, then period. Words lie between
    ASCII white space; in the new text single spaces part them. A null text stays null and has no runs. All
    rows stay, repeated ones too, each judged alone; a text of any length is searched as a whole.
    """
    found = pack(docs, found=runs_and_rest(named(text_col)))
    text = F.when(F.col("row").getField(text_col).isNotNull(), F.col("found.collapsed"))
    return unpack(found, docs.columns, {text_col: text, "runs": F.col("found.runs"), "n_words": F.col("found.n_words")})


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the text without repeats.

    Of runs equally long the first, then the one of the smallest period counts as the longest.
    """
    found = collapse_runs(docs.select(named(id_col).alias("id"), named(text_col).alias("text")), "text")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = found.select("id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"),
                           F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                           F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return longest.select(F.col("id").alias(id_col), "n_runs", (-F.col("longest.start")).alias("start"), length.alias("length"),
                          period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
                          "runs_sha256", "collapsed_sha256")
