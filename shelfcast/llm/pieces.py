"""Sentence-piece encoding and decoding with a given vocabulary file.

All pieces sit in one Aho-Corasick automaton. A single pass over the text reports, at every position,
each piece that ends there (the automaton's output links), and each report relaxes the best score of
that position; walking the best steps back gives the highest-scoring segmentation.

No piece spans the start of a word, so texts are cut there and each distinct word is solved once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfcast.sources.tables import read_table

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
CACHED_WORDS = 400_000
ROWS_AT_ONCE = 500
CACHED_LENGTH = 40
UNKNOWN_PENALTY = 10.0


class SolvedWords(dict):
    """The ids of words met before; looking up a new word solves it. Long words are not kept."""

    def __init__(self, solve: Callable[[str], tuple[int, ...]]) -> None:
        super().__init__()
        self.solve = solve

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.solve(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class PieceModel:
    """A vocabulary file's pieces, scores and text normalization."""

    def __init__(self, model: bytes) -> None:
        self.rules = SentencePieceProcessor(model_proto=model)
        ids = range(self.rules.get_piece_size())
        self.texts = [self.rules.id_to_piece(i) for i in ids]
        self.unknown = self.rules.unk_id()
        self.bytes = {int(self.texts[i][3:5], 16): i for i in ids if self.rules.is_byte(i)}
        self.byte_of = {i: value for value, i in self.bytes.items()}
        self.is_byte = np.isin(np.arange(len(self.texts)), list(self.byte_of))
        plain = [i for i in ids if not (self.rules.is_byte(i) or self.rules.is_control(i)
                                        or self.rules.is_unused(i) or self.rules.is_unknown(i))]
        self.shown = ["" if self.rules.is_control(i) else self.texts[i].replace(SPACE, " ") for i in ids]
        self.unknown_score = min(self.rules.get_score(i) for i in plain) - UNKNOWN_PENALTY
        self.characters = {self.texts[i] for i in plain if len(self.texts[i]) == 1}
        self.by_word = not any(SPACE in self.texts[i].lstrip(SPACE) for i in plain)
        self.automaton = ahocorasick.Automaton()
        for i in plain:
            self.automaton.add_word(self.texts[i], (len(self.texts[i]), self.rules.get_score(i), i))
        self.automaton.make_automaton()
        self.solved = SolvedWords(self.segment)

    def segment(self, text: str) -> tuple[int, ...]:
        """Ids of the best segmentation of a normalized text; the longest piece wins a tie."""
        best, step = [0.0] + [-np.inf] * len(text), [(0, self.unknown)] * (len(text) + 1)
        closed, strange = 0, not self.characters.issuperset(text)

        def close(end: int) -> int:
            """Lets a character that is no piece stand as unknown, once all pieces ending there are in."""
            for at in range(closed + 1, end + 1):
                if text[at - 1] not in self.characters and best[at - 1] + self.unknown_score > best[at]:
                    best[at], step[at] = best[at - 1] + self.unknown_score, (1, self.unknown)
            return max(closed, end)

        for last, (length, score, piece) in self.automaton.iter(text):
            if strange and closed < last:
                closed = close(last)
            value = best[last + 1 - length] + score
            if value > best[last + 1]:
                best[last + 1], step[last + 1] = value, (length, piece)
        if strange:
            close(len(text))
        found, at = [], len(text)
        while at:
            length, piece = step[at]
            if piece != self.unknown:
                found.append(piece)
            elif self.bytes:
                found.extend(self.bytes[b] for b in reversed(text[at - length:at].encode()))
            elif not found or found[-1] != self.unknown:
                found.append(piece)
            at -= length
        return tuple(reversed(found))

    def encode(self, text: str) -> np.ndarray:
        text = self.rules.normalize(text)
        words = WORD.findall(text) if self.by_word else [text]
        return np.fromiter(chain.from_iterable(map(self.solved.__getitem__, words)), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The normalized text of the ids, without the space that encoding puts in front."""
        if self.is_byte[ids].any():
            text = b"".join([bytes([self.byte_of[i]]) if i in self.byte_of else self.shown[i].encode()
                             for i in ids.tolist()]).decode(errors="replace")
        else:
            text = "".join(map(self.shown.__getitem__, ids.tolist()))
        return text.removeprefix(" ")


def read_model(path: str) -> bytes:
    """A vocabulary file, read once where the job starts; tasks get its bytes."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(1)
def loaded(model: bytes) -> PieceModel:
    """The model in this Python worker, which keeps the words it has solved from one task to the next."""
    return PieceModel(model)


def encode(text: Column, model: bytes) -> Column:
    """Token ids of each text (array<int>): null for null, empty for an empty text."""
    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = loaded(model)
        for batch in batches:
            yield batch.map(lambda t: None if t is None else pieces.encode(t))
    return ids(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of each list of token ids; null for null."""
    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = loaded(model)
        for batch in batches:
            yield batch.map(lambda found: None if found is None else pieces.decode(found))
    return texts(ids)


def encode_and_check(text: Column, model: bytes) -> Column:
    """``token_ids`` as :func:`encode` gives them, and ``restored``: whether decoding them gives the text back exactly."""
    @F.pandas_udf("token_ids array<int>, restored boolean")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = loaded(model)

        def one(text: str | None) -> tuple[np.ndarray | None, bool]:
            if text is None:
                return None, True
            ids = pieces.encode(text)
            return ids, pieces.decode(ids) == text
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):  # ids of a whole batch would take far more room than its texts
                yield pd.DataFrame([one(t) for t in batch[start:start + ROWS_AT_ONCE]], columns=["token_ids", "restored"])
    return both(text)


def encoded_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document's token ids, and whether decoding them gives the text back exactly.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = docs.select("doc_id", encode_and_check(F.col("text"), model).alias("e")).select("doc_id", "e.*")
    return encoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "restored")
