"""One standard name per product from the many ways its name was typed.

Names of a product that differ by a slip of the keyboard belong together, and so do names linked by a chain of
such slips. Two names that are alike agree, but for one letter at most, in their first word and in their last; so
only names that share a hash of both words, each as it is or with one letter left out, are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.codes import NO_CODE
from shelfcast.operators.components import components

LEAST_LETTERS = 5
LONG_WORD = 30


def name_words(memo: Column) -> Column:
    """A name's words in lower case, without a closing remark in brackets."""
    def split(text: Column) -> Column:
        return F.filter(F.split(text, r"[ \t\r\n]+"), lambda w: w != "")

    text = F.lower(memo)
    remark = text.rlike(r"\)[ \t\r\n]*\z") & text.contains("(")
    return split(F.when(remark, F.regexp_replace(text, r"\([^(]*\z", "")).otherwise(text))


def _spelled(word: Column) -> Column:
    """Whether slips count in a word: it has five characters or more and no digit."""
    return (F.char_length(word) >= LEAST_LETTERS) & ~word.rlike(r"\p{Nd}")


def _slips(word: Column) -> Column:
    """What two words that differ by one slip have in common at least once."""
    size = F.char_length(word)
    shorter = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1)))
    half = LONG_WORD // 2 - 1
    ends = F.array(F.concat(F.lit("<"), F.left(word, F.lit(half))), F.concat(F.lit(">"), F.right(word, F.lit(half))))
    nothing = F.array().cast("array<string>")
    return F.when(~_spelled(word), F.array(word)).otherwise(F.concat(
        F.array(word), F.when(size <= LONG_WORD, shorter).otherwise(nothing), F.when(size >= LONG_WORD, ends).otherwise(nothing)))


def _one_slip(a: Column, b: Column) -> Column:
    """Whether one character added, missing or changed, or two neighbours swapped, turn one word into the other."""
    swapped = F.exists(F.sequence(F.lit(1), F.char_length(a) - 1), lambda i: F.concat(
        F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2)) == b)
    return (F.levenshtein(a, b, 1) >= 0) | ((F.char_length(a) == F.char_length(b)) & swapped)


def alike(a: Column, b: Column) -> Column:
    """Whether two names of equally many words differ by no more than a slip in each spelled word."""
    return F.forall(F.arrays_zip(a.alias("a"), b.alias("b")), lambda w: (w["a"] == w["b"]) | (
        _spelled(w["a"]) & _spelled(w["b"]) & _one_slip(w["a"], w["b"])))


def standard_names(clean: DataFrame) -> DataFrame:
    """Per product and memo as typed: its lines, the ``standard_name`` of its group, and whether the group is the main one.

    The standard name is the group's memo with most lines; the main group is the product's largest. Ties go to the
    name first in binary order. Lines without a code, memo or any word in it are left out.
    """
    typed = clean.where((F.col("product") != NO_CODE) & F.col("memo").isNotNull()).groupBy("product", "memo").agg(
        F.count(F.lit(1)).alias("lines"))
    named = typed.withColumn("words", name_words(F.col("memo"))).where(F.size("words") > 0).withColumn(
        "node", F.concat_ws("\n", "product", F.array_join("words", " "))).checkpoint()
    names = named.select("node", "product", "words").distinct()
    firsts, lasts = _slips(F.get("words", F.lit(0))), _slips(F.element_at("words", -1))
    keys = F.array_distinct(F.flatten(F.transform(firsts, lambda a: F.transform(
        lasts, lambda b: F.xxhash64("product", F.size("words"), a, b)))))
    keyed = names.select("node", "words", F.explode(keys).alias("key"))
    other = keyed.withColumnsRenamed({"node": "b", "words": "b_words"})
    near = keyed.join(other, "key").where((F.col("node") < F.col("b")) & (F.size("words") == F.size("b_words")))
    links = near.where(alike(F.col("words"), F.col("b_words"))).select(F.col("node").alias("a"), "b")
    roots = components(links).withColumnRenamed("node", "member")
    grouped = named.join(roots, F.col("node") == F.col("member"), "left").select(
        "product", "memo", "lines", F.coalesce("root", "node").alias("root")).checkpoint()
    groups = grouped.groupBy("product", "root").agg(
        F.min_by("memo", F.struct(-F.col("lines"), "memo")).alias("standard_name"), F.sum("lines").alias("total"))
    main = groups.groupBy("product").agg(F.min_by("root", F.struct(-F.col("total"), "standard_name")).alias("main"))
    chosen = groups.join(main, "product").select(F.col("root").alias("of"), "standard_name", (F.col("root") == F.col("main")).alias("is_main"))
    return grouped.join(chosen, F.col("root") == F.col("of")).select("product", "memo", "lines", "standard_name", "is_main")
