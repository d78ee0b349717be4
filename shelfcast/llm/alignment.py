"""Alignment of two tokenizers' tokens on the same texts, and how often their ids go together.

Both tokenizers cut the same bytes. With a matrix of tokens by bytes for each, the product of one with the
other's transpose links the tokens that overlap. Offsets where tokens of both end cut the tokens into groups,
the smallest parts that both tokenizers agree on; the product of the two matrices of tokens by groups links
all tokens that share a group.

Neither tokenizer joins bytes across a single space between two other characters, so texts are cut there, and
each different part is aligned once for all texts of a chunk. A further product, of texts by parts with parts
by links, gives every text's links. Their counts over the corpus are summed from one row for each chunk
and link, and go back to the chunk the same way, so no text is shuffled and no link travels once per text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from zstandard import ZstdCompressor, ZstdDecompressor

from shelfcast.llm.rows import named
from shelfcast.llm.sparse import Rows, sums
from shelfcast.session import work_dir
from shelfcast.sources.tables import read_table

BYTE_PAIRS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
# How byte-pair ranks expect a text to be cut before merging.
PRE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES = 4_000_000
ENCODED_AT_ONCE = 4096
CUT = re.compile(r"(?<=\S) (?=\S)")
NO_TOKENS = np.zeros(0, dtype=np.int64)


class Tokenizer:
    """An encoder of texts behind one space, and the bytes of each of its tokens."""

    def __init__(self, encode: Callable[[str], np.ndarray], token_bytes: list[bytes]) -> None:
        self.encode, self.token_bytes = encode, token_bytes
        self.size = np.array([len(b) for b in token_bytes])

    def restores(self, ids: np.ndarray, text: str) -> bool:
        """Whether the bytes of the tokens are exactly a space and the text."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())) == b" " + text.encode()


@lru_cache(1)
def tokenizers(byte_pairs: bytes, pieces: bytes) -> tuple[Tokenizer, Tokenizer]:
    """Both tokenizers in this Python worker, from the contents of their files."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, byte_pairs.splitlines())}
    merging = tiktoken.Encoding("byte pairs", pat_str=PRE_SPLIT, mergeable_ranks=ranks, special_tokens={})
    rules = SentencePieceProcessor(model_proto=pieces)
    shown = [bytes([int(p[3:5], 16)]) if rules.is_byte(i) else p.replace("▁", " ").encode()
             for i in range(rules.get_piece_size()) for p in [rules.id_to_piece(i)]]
    return (Tokenizer(lambda text: merging.encode_to_numpy(" " + text).astype(np.int64), sorted(ranks, key=ranks.get)),
            Tokenizer(lambda text: np.array(rules.encode(text, num_threads=1), dtype=np.int64), shown))


@lru_cache(1)
def written_ids(a_ids: int, b_ids: int) -> list[str]:
    """Every id with every sign that can follow it: ``,`` and ``|`` for the first tokenizer, ``,``, ``;`` and a line end for the second."""
    return [f"{i}{sign}" for n, signs in ((a_ids, ",|"), (b_ids, ",;\n")) for sign in signs for i in range(n)]


def encode_parts(parts: list[str], a: Tokenizer, b: Tokenizer) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids of the parts joined by spaces, as many parts at once as the second tokenizer keeps exactly; none for a part it changes.

    Merging bytes never changes a text.
    """
    text = " ".join(parts)
    b_ids = b.encode(text)
    if b.restores(b_ids, text):
        yield len(parts), a.encode(text), b_ids
    elif len(parts) == 1:
        yield 1, NO_TOKENS, NO_TOKENS
    else:
        half = len(parts) // 2
        yield from encode_parts(parts[:half], a, b)
        yield from encode_parts(parts[half:], a, b)


class AlignedParts:
    """Tokens, groups and links of parts of texts; ``alone`` parts at the end are encoded one by one."""

    def __init__(self, parts: list[str], alone: int, a: Tokenizer, b: Tokenizer) -> None:
        usual = len(parts) - alone
        steps = [*range(0, usual, ENCODED_AT_ONCE), *range(usual, len(parts) + 1)]
        found = [x for i, j in pairwise(steps) for x in encode_parts(parts[i:j], a, b)]
        self.exact = np.repeat([len(x) > 0 for _, x, _ in found], [n for n, _, _ in found]).astype(bool)
        a_ids, b_ids = (np.concatenate([NO_TOKENS, *[x[k] for x in found]]) for k in (1, 2))
        a_ends, b_ends = np.cumsum(a.size[a_ids]), np.cumsum(b.size[b_ids])
        ends = np.cumsum(np.where(self.exact, [1 + (len(p) if p.isascii() else len(p.encode())) for p in parts], 0))
        a_part, b_part = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)

        def per_part(part: np.ndarray) -> np.ndarray:
            return np.bincount(part, minlength=len(parts))

        self.n_a, self.n_b = per_part(a_part), per_part(b_part)
        self.n_overlaps = per_part(a_part[overlaps(a_ends, b_ends).row_numbers])

        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        self.n_groups = per_part(np.searchsorted(ends, cuts))
        # One row for each different id of a part: a group of many equal tokens stays small.
        kinds, row = np.unique(a_part * len(a.size) + a_ids, return_inverse=True)
        shared = Rows.of(row, a_group, np.ones_like(row), len(kinds), len(cuts)).times(
            Rows.of(b_group, b_ids, np.ones_like(b_ids), len(cuts), len(b.size)))
        kind = kinds[shared.row_numbers]
        self.pairs, column = np.unique((kind % len(a.size) << 32) + shared.columns, return_inverse=True)
        self.links = Rows.of(kind // len(a.size), column, shared.values, len(parts), len(self.pairs))
        self.written = self._write(a_ids, b_ids, a_group, b_group, np.isin(cuts, ends), a, b)

    def _write(self, a_ids: np.ndarray, b_ids: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, last: np.ndarray,
               a: Tokenizer, b: Tokenizer) -> list[str]:
        """Each part's groups as ``a1,a2|b1;a3|b2,b3``; ``last`` tells the last group of each part."""
        signs = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
        a_size, b_size = len(a.size), len(b.size)
        a_closes, b_closes = np.diff(a_group, append=-1) != 0, np.diff(b_group, append=-1) != 0
        signs[np.arange(len(a_ids)) + np.searchsorted(b_group, a_group)] = a_ids + a_size * a_closes
        signs[np.arange(len(b_ids)) + np.searchsorted(a_group, b_group, "right")] = (
            2 * a_size + b_ids + b_size * (b_closes * (1 + last[b_group])))
        texts = iter("".join(map(written_ids(a_size, b_size).__getitem__, signs.tolist())).split("\n"))
        return [next(texts) if kept else "" for kept in self.exact]


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> Rows:
    """How many bytes each token of one side shares with each of the other, given where they end in the same bytes."""
    size = int(a_ends[-1]) if len(a_ends) else 0

    def by_bytes(ends: np.ndarray) -> Rows:
        return Rows(np.concatenate([[0], ends]), np.arange(size), np.ones(size, dtype=np.int64), size)

    return by_bytes(a_ends).times(by_bytes(b_ends).transposed())


def split_texts(texts: list[str | None]) -> tuple[list[str], int, np.ndarray, np.ndarray]:
    """The different parts of the texts, how many at the end need encoding alone, all texts' parts and their numbers."""
    places: defaultdict[str, int] = defaultdict()
    places.default_factory = places.__len__
    found = [np.fromiter(map(places.__getitem__, t.split(" ")), dtype=np.int64) if t else NO_TOKENS for t in texts]

    # Next to other white space a single space is no boundary; texts with such places are cut anew.
    odd = [not p or p.strip() != p for p in places]
    if any(odd):
        again = np.array(odd)
        for i, text in enumerate(texts):
            if again[found[i]].any():
                found[i] = np.fromiter(map(places.__getitem__, CUT.split(text)), dtype=np.int64)
        odd += [not p or p.strip() != p for p in islice(places, len(odd), None)]
    odd = np.array(odd, dtype=bool)
    order = np.argsort(odd, kind="stable")
    parts = list(places)
    number = np.empty_like(order)
    number[order] = np.arange(len(order))
    return [parts[i] for i in order], int(odd.sum()), number[np.concatenate([NO_TOKENS, *found])], np.array([len(f) for f in found], dtype=np.int64)


def align_chunk(texts: list[str | None], a: Tokenizer, b: Tokenizer) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
    """Columns with one entry per text; the chunk's links, and how many of its texts hold each."""
    parts, alone, found, lengths = split_texts(texts)
    aligned = AlignedParts(parts, alone, a, b)
    kept = (lengths > 0) & (sums(~aligned.exact[found], lengths) == 0)
    found, lengths = found[np.repeat(kept, lengths)], np.where(kept, lengths, 0)
    held = Rows.of(np.repeat(np.arange(len(texts)), lengths), found, np.ones_like(found), len(texts), len(parts)).times(aligned.links)
    columns = {name: sums(getattr(aligned, name)[found], lengths) for name in ("n_a", "n_b", "n_groups", "n_overlaps")}
    ends = np.cumsum(lengths)
    columns["groups_sha256"] = [hashlib.sha256(";".join(map(aligned.written.__getitem__, found[i:j].tolist())).encode()).hexdigest()
                                if j > i else "" for i, j in zip(ends - lengths, ends)]
    columns["n_links"] = sums(held.values, held.lengths)
    # Steps from link to link are small numbers, which pack well.
    steps = np.diff(held.columns, prepend=0)
    steps[held.starts[:-1][held.lengths > 0]] = held.columns[held.starts[:-1][held.lengths > 0]]
    pack = ZstdCompressor(level=1).compress
    columns["links"] = [pack(np.concatenate([steps[i:j], held.values[i:j]]).astype(np.int32).tobytes()) for i, j in pairwise(held.starts)]
    return columns, aligned.pairs, np.bincount(held.columns, minlength=len(aligned.pairs))


COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_overlaps")


def aligned_documents(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How two tokenizers' tokens of each text go together, and how common these links are in all texts.

    One row per input row: ``id_col``; the numbers of tokens ``n_a`` and ``n_b``, of groups, of links (pairs of
    tokens in one group) and of overlaps (pairs that share a byte); ``n_best``, the links whose two ids are
    linked in as many texts as the first id is with any; ``count_sum``, the number of texts that hold each link,
    summed over links; and the SHA-256 of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Texts are encoded whole, behind one space and without special tokens. A text that is null, empty or changed by a
    tokenizer has no tokens: zeros and an empty hash. Repeated rows each count as a text.
    """
    files = []
    for name in (BYTE_PAIRS, PIECES):
        with open(os.path.join(tokenizer_dir, name), "rb") as file:
            files.append(file.read())
    spark = docs.sparkSession
    rows = docs.select(named(id_col).alias("id"), named(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counts = ", ".join(f"{c} bigint" for c in COUNTS)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = tokenizers(*files)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()) // CHUNK_BYTES
            starts = [*np.flatnonzero(np.diff(size, prepend=-1)), len(size)]
            for i, j in pairwise(starts):
                columns, pairs, holders = align_chunk(batch["text"][i:j].to_pylist(), a, b)
                first = [True] + [False] * (j - i - 1)
                yield pa.RecordBatch.from_pydict({
                    "chunk": [chunk] * (j - i), "id": batch["id"][i:j], **{c: columns[c] for c in COUNTS},
                    "groups_sha256": columns["groups_sha256"], "links": pa.array(columns["links"], pa.binary()),
                    "pairs": pa.array([pairs if f else None for f in first], pa.list_(pa.int64())),
                    "holders": pa.array([holders if f else None for f in first], pa.list_(pa.int64()))})
                chunk += 1

    path = work_dir(spark, "alignment")
    rows.mapInArrow(align, f"chunk bigint, id {kind}, {counts}, groups_sha256 string, links binary, "
                           "pairs array<bigint>, holders array<bigint>").write.parquet(path)
    met = spark.read.parquet(path).where("pairs IS NOT NULL").select("chunk", F.posexplode(F.arrays_zip("pairs", "holders")).alias("link", "p")).select(
        "chunk", "link", F.col("p.pairs").alias("pair"), F.col("p.holders").alias("n"))
    totals = met.groupBy("pair").agg(F.sum("n").alias("texts")).withColumn(
        "best", F.col("texts") == F.max("texts").over(Window.partitionBy(F.shiftright("pair", 32))))
    known = met.join(totals, "pair").select("chunk", "link", "texts", "best")

    def score(held: pa.Table, links: pa.Table) -> pa.Table:
        order = np.argsort(links["link"].to_numpy())
        texts, best = links["texts"].to_numpy()[order], links["best"].to_numpy()[order]
        unpack = ZstdDecompressor().decompress
        both = (np.frombuffer(unpack(x), np.int32).astype(np.int64).reshape(2, -1) for x in held["links"].to_pylist())
        found = [(np.cumsum(steps), times) for steps, times in both]
        return pa.table({"id": held["id"], **{c: held[c] for c in COUNTS},
                         "n_best": [int(times @ best[link]) for link, times in found],
                         "count_sum": [int(times @ texts[link]) for link, times in found], "groups_sha256": held["groups_sha256"]})

    scored = spark.read.parquet(path).drop("pairs", "holders").groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(
        score, f"id {kind}, {counts}, n_best bigint, count_sum bigint, groups_sha256 string")
    return scored.withColumnRenamed("id", id_col)


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's alignment; the tokenizers' folder defaults to the one that TOKENIZER_DIR names."""
    return aligned_documents(read_table(spark, data_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
