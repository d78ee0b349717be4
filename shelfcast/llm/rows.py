"""Helpers the text operators share: any column names, row identity, words, and cutting parts out of a text.

Documents are told apart by their id and a 32-bit hash of their text (``version``). Rows equal in both
are one document listed twice and always get the same result; a null id is an id like any other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """The column with exactly this name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def pack(df: DataFrame, **parts: Column) -> DataFrame:
    """The whole input row as one struct ``row`` beside working columns, so names cannot clash."""
    return df.select(F.struct(*[named(c).alias(c) for c in df.columns]).alias("row"),
                     *[value.alias(name) for name, value in parts.items()])


def unpack(df: DataFrame, columns: list[str], new: Mapping[str, Column]) -> DataFrame:
    """The packed columns again; ``new`` ones replace those of the same name or follow them."""
    taken = {name.lower(): (name, value) for name, value in new.items()}
    out = []
    for c in columns:
        name, value = taken.pop(c.lower(), (c, F.col("row").getField(c)))
        out.append(value.alias(name if value is not None else c))
    return df.select(*out, *[value.alias(name) for name, value in taken.values()])


def version(text: Column) -> Column:
    """A 32-bit hash of the text, which tells rows with one id and different texts apart."""
    return F.hash(text)


def words(text: Column) -> Column:
    """Lower-case words between white space; null for a null text."""
    return F.array_remove(F.split(F.lower(text), r"\s+"), "")


def without(parts: Column, positions: Column, separator: str) -> Column:
    """The parts at all other 0-based positions, joined; the cost is linear in the number of parts."""
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), positions)
    return F.array_join(F.transform(kept, lambda i: F.get(parts, i)), separator)
