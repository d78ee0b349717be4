"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements and one integer whose
bit *i* says that rule *i* failed, so a policy is just a mask of the rules it enforces: a new policy,
or the effect of leaving a rule out, is bit arithmetic on the ledger and never reads a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.rows import named, pack, unpack
from shelfcast.sources.tables import read_table

WHITESPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# Rule names in bit order; a failing rule sets its bit. Append new rules, never reorder.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}

# Versioned policies: the rules whose failure rejects a document. Repeated lines are measured but not
# enforced by v1: on their own they reject more short clean texts than junk.
POLICIES = {
    "base": ["too_few_words", "repeated_passages"],
    "v1": ["too_few_words", "repeated_passages", "symbol_heavy", "short_words", "long_words"],
}


def mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in rules)


def _length_without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def repeated_word_count(hashes: Column, places: Column, window: int) -> Column:
    """Words lying in a window that the text holds more than once, from its sorted (hash, place) pairs.

    ``hashes`` are the window hashes in text order, ``places`` the sorted pairs; both must be plain columns.
    """
    def same(i: Column) -> Column:
        return F.get(places, i)["hash"]

    repeated = F.filter(places, lambda x, i: F.coalesce(same(i - 1) == x["hash"], F.lit(False))
                        | F.coalesce(same(i + 1) == x["hash"], F.lit(False)))
    starts = F.sort_array(F.transform(repeated, lambda x: x["place"]))
    step = F.struct(F.lit(0).alias("words"), F.lit(-window).alias("last"))
    return F.when(F.size(hashes) == 0, 0).otherwise(F.aggregate(
        starts, step,
        lambda s, at: F.struct((s["words"] + F.least(F.lit(window), at - s["last"])).alias("words"), at.alias("last")),
        lambda s: s["words"]))


def rule_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with measurements and ``failed_rules``, the failure bits of all ``RULES``.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (lines with a word), ``n_dup_lines``,
    ``n_repeat_words`` (all long) and ``failed_rules`` (int), replacing columns of those names. A null
    text counts as empty: zero everywhere, so it fails only ``too_few_words``.
    """
    text = F.coalesce(named(text_col), F.lit(""))
    split = pack(docs, text=text).withColumn(
        "words", F.array_remove(F.split("text", r"[ \x09-\x0D]+"), ""))
    hashed = split.withColumn("run", F.transform("words", lambda w: F.xxhash64(w)))
    for width in (1, 2, 4):  # each pass joins neighbouring runs of words into runs twice as long
        hashed = hashed.withColumn("run", F.zip_with(
            "run", F.slice("run", F.lit(width + 1), F.size("run")), lambda a, b: F.xxhash64(a, b)))
    hashed = hashed.withColumn("hashes", F.slice(
        "run", F.lit(1), F.greatest(F.size("words") - REPEAT_WINDOW + 1, F.lit(0))))
    # Most texts repeat no window; only the others pay for sorting theirs.
    placed = hashed.withColumn("places", F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, WHITESPACE, "")) > 0)
    measured = placed.withColumn("lines", lines).select(
        "row",
        F.size("words").cast("bigint").alias("n_words"),
        _length_without(F.col("text"), WHITESPACE).cast("bigint").alias("word_chars"),
        (F.char_length("text") - _length_without(F.col("text"), SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(F.col("places").isNull(), 0).otherwise(
            repeated_word_count(F.col("hashes"), F.col("places"), REPEAT_WINDOW)).cast("bigint").alias("n_repeat_words"))
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    bits = sum((F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(RULES.values())), F.lit(0))
    judged = measured.withColumn("failed_rules", bits)
    return unpack(judged, docs.columns, {n: F.col(n) for n in [*names, "failed_rules"]})


def passes(policy: str) -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(mask(POLICIES[policy])) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents failing it, and documents that only this rule rejects.

    The ledger is first counted by its bits (at most 2 to the number of rules rows), so the
    comparison costs the same for any number of rules and policies.
    """
    enforced = mask(POLICIES[policy])
    counts = ledger.groupBy(F.col("failed_rules").bitwiseAND(enforced).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in POLICIES[policy]])
    return (counts.select("bits", "n", F.explode(rules).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_by_this_rule")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every document and whether the base rules and the current policy keep it."""
    ledger = rule_ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base_failed = ~passes("base")
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), passes("v1").alias("kept"), "failed_rules")
