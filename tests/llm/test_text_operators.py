"""The text operators against brute force, round trips and laws, on small made-up rows."""

import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.llm import chat, language, line_dedup, near_duplicates, packing, passages, pieces, quality, search, sharding
from shelfcast.operators.components import components

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, id string, version string"


def frame(spark, texts, schema=SCHEMA):
    """Documents with clashing extra columns; ids count from 0."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", "r", "x", "v") for i, t in enumerate(texts)], schema)


def prose(seed, n):
    """Made-up words, different for each seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]


ODD = [None, "", " \n \n ", "one", "a\nb\nc\nd", "x\na\nb\nc", "a\na\na\na\na\na", "é #<>& 漢字\n" * 3]


def test_line_dedup_keeps_first_copies(spark):
    docs = frame(spark, [*ODD, "a\nb\nc\nd"])
    out = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert [out[i].text for i in range(4)] == ODD[:4]
    assert out[4].text == "a\nb\nc\nd" and out[5].text == "x" and out[5].removed_lines == 3
    assert out[6].text == "a\na\na" and out[8].text == "" and out[8].version == "v"
    twice = docs.where("doc_id = 4").union(docs.where("doc_id = 4"))
    assert [r.removed_lines for r in line_dedup.drop_repeated_lines(twice).collect()] == [0, 0]


def test_growing_by_one_shard_moves_rows_only_there(spark):
    keys = spark.range(5000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"))
    rows = sharding.assign_shards(sharding.assign_shards(keys, "k", 8), "k", 9, "grown").collect()
    assert all(r.grown in (r.shard, 8) for r in rows)
    counts = Counter(r.grown for r in rows)
    assert set(counts) == set(range(9)) and max(counts.values()) < 1.3 * min(counts.values())


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 9, (300, 6))
    vectors[100:200] = vectors[7]  # many ties
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(5, vectors[5].tolist())],
                                 "vec_id bigint, weights array<bigint>")
    got = {tuple(r) for r in search.top_k(rows, rows.where("vec_id % 50 = 0"), 5).collect()}
    want = set()
    for q in range(0, 300, 50):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        want |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert got == want
    few = rows.where("vec_id in (0, 1)")
    assert search.top_k(few, few, 5).count() == 2 and search.top_k(few.limit(0), few, 5).count() == 0


def test_packing_holds_every_text_once_without_conflicts(spark):
    texts = [*ODD, "y" * 95, *["z" * 7] * 5]
    rows = packing.pack_documents(frame(spark, texts), capacity=20).collect()
    found = {}
    for r in rows:
        at = 0
        assert len(r.text) == r.n_chars <= 20
        held = [i % 3 for i in r.doc_ids]
        assert len(held) == len(set(held))
        for doc, start, length in zip(r.doc_ids, r.starts, r.lengths):
            found[doc, start] = r.text[at:at + length]
            at += length
    assert {i: "".join(found[k] for k in sorted(found) if k[0] == i) for i in range(len(texts))} == dict(
        enumerate(t or "" for t in texts))
    assert packing.best_fit([(6, 1, 0), (5, 2, 0), (4, 1, 0), (4, 0, 0)], 10) == [0, 1, 1, 0]


def test_near_copies_are_packed_apart(spark, scratch):
    base = prose(70, 200)
    texts = [" ".join(base), " ".join(base[:100] + ["new"] + base[101:]), " ".join(prose(71, 200))]
    frame(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    sequences = [set(r.doc_ids) for r in packing.packed_documents(spark, scratch).collect()]
    assert sorted(i for s in sequences for i in s) == [0, 1, 2]
    assert len(sequences) == 2 and not any({0, 1} <= s for s in sequences)


def test_near_duplicates_join_edited_copies_only(spark):
    base = prose(1, 200)
    edited = base[:100] + ["new"] + base[101:]
    texts = [*ODD, " ".join(base), " ".join(edited), " ".join(prose(2, 200)), " ".join(base), " ".join(base[:100] + prose(3, 100)), None]
    out = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()}
    n = len(ODD)
    assert out == {i: i for i in range(len(texts))} | {n + 1: n, n + 3: n}
    assert near_duplicates.near_duplicate_classes(frame(spark, ["a"]).limit(0)).count() == 0


def test_one_document_of_each_class_is_kept(spark):
    a, b, c, d = (prose(60 + i, 200) for i in range(4))
    rows = [(1, a), (1, a), (2, a), (3, b), (3, b[:100] + ["new"] + b[101:]), (None, c), (None, c), (None, d), (3, d[:90]), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, t and " ".join(t)) for i, t in rows], "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text and r.text.split()[0]) for r in kept) == {
        (1, a[0]): 1, (3, b[0]): 1, (None, c[0]): 1, (None, d[0]): 1, (3, d[0]): 1, (None, None): 2}


def test_near_duplicates_among_texts_with_the_same_long_footer(spark):
    footer = prose(50, 270)
    texts = [" ".join(prose(1000 + i, 40) + footer) for i in range(300)]
    texts += [" ".join(prose(1000 + i, 40)[:15] + prose(2000 + i, 25) + footer) for i in range(100)]
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    links = [(a, b) for b in range(len(sets)) for a in range(b) if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    expected = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    out = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()}
    assert len(links) == 100 and out == {i: expected.get(i, i) for i in range(len(texts))}


def test_near_duplicates_that_repeat_a_passage_more_often(spark):
    texts = []
    for i in range(40):
        words = prose(3000 + i, 200)
        texts += [" ".join(words), " ".join(words + words[-60:] * 100)]
    out = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()}
    assert out == {i: i - i % 2 for i in range(len(texts))}


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(5)
    elements = near_duplicates.mix(np.arange(1, 301, dtype=np.uint64))
    x, y = rng.uniform(0.5, 4, 300), rng.uniform(0.5, 4, 300)
    exact = sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in range(300))
    agree = near_duplicates.signature(elements, x, 20000) == near_duplicates.signature(elements, y, 20000)
    assert abs(agree.mean() - exact) < 0.03


def test_texts_signed_together_get_the_signatures_they_get_alone():
    rng = np.random.default_rng(8)
    texts = [rng.integers(-2**62, 2**62, n) for n in (1, 4, 5, 80, 3000)]
    texts.append(np.tile(texts[3], 5))
    for text, keys in zip(texts, near_duplicates.keys_of(texts)):
        assert np.array_equal(keys, near_duplicates.keys_of([text])[0])


def test_sets_differ_by_no_less_than_their_parity_bits():
    rng = np.random.default_rng(9)
    sets = [np.unique(rng.integers(-2**31, 2**31, n).astype(np.int32)) for n in (0, 1, 30, 900)]
    sets += [np.union1d(s[::2], sets[2]) for s in sets]
    bits = [np.unpackbits(b.view(np.uint8)) for b in next(near_duplicates.parities.func(iter([pd.Series(sets)])))]
    for a, x in zip(sets, bits):
        for b, y in zip(sets, bits):
            assert (x != y).sum() <= len(np.setxor1d(a, b))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    out = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert out == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_ledger_counts_repeated_windows(spark):
    words = prose(4, 30)
    texts = [*ODD, " ".join(words + words[:9]), " ".join(words)]
    out = {r.doc_id: r for r in quality.rule_ledger(frame(spark, texts)).collect()}
    n = len(ODD)
    assert out[n].n_repeat_words == 18 and out[n].failed_rules == quality.mask(["repeated_passages"])
    assert out[n + 1].failed_rules == 0 and out[0].failed_rules == quality.mask(["too_few_words"])
    assert (out[6].n_lines, out[6].n_dup_lines, out[7].n_symbols) == (6, 5, 12)
    ledger = quality.rule_ledger(frame(spark, texts))
    report = {r.rule: (r.failed, r.only_by_this_rule) for r in quality.ablation(ledger, "base").collect()}
    assert report == {"too_few_words": (n, n), "repeated_passages": (1, 1)}


def test_pieces_find_the_best_score_and_decode(spark):
    raw = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = pieces.PieceModel(raw)
    score = [model.rules.get_score(i) for i in range(len(model.texts))]
    known = {t: i for i, t in enumerate(model.texts)}
    for word in ["▁the", "▁international", "▁ononthe", "abcabc"]:
        best = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            best[end] = max(best[start] + score[known[word[start:end]]] for start in range(end) if word[start:end] in known)
        assert sum(score[i] for i in model.segment(word)) == best[-1]
    texts = [*ODD, "  two  spaces 🙂\t", "a" * 3000]
    docs = frame(spark, texts).withColumn("ids", pieces.encode(F.col("text"), raw))
    assert {r.doc_id: r.back for r in docs.select("doc_id", pieces.decode(F.col("ids"), raw).alias("back")).collect()} == dict(enumerate(texts))


def test_languages_back_off_to_character_grams(spark):
    known = [(i, text, lang) for i, (text, lang) in enumerate([("the thing other than this", "en"), ("der schnee und schloss", "de")] * 5)]
    model = language.fit_languages(spark.createDataFrame(known, "doc_id bigint, text string, lang string"))
    asked = spark.createDataFrame([(t,) for t in ["The this", "thother", "schnoss", "12 !", None, "", "² ½ ①", "²schnee½"]], "text string")
    found = [tuple(r.f) for r in asked.select(language.identify(F.col("text"), model).alias("f")).collect()]
    assert [f[0] for f in found] == ["en", "en", "de", "und", "und", "und", "und", "de"]
    assert all(0 <= f[1] <= 1 for f in found)


def test_corpus_stages_cut_texts_and_predict_once(spark):
    passage, lines = " ".join(prose(80, 60)), "\n".join(prose(81, 5))
    texts = [passage, passage + " " + passage, lines, lines, lines + "\nlast", None, "", "12"]
    docs = frame(spark, texts).drop("row", "id", "version").withColumn("n_chars", F.lit(0).cast("bigint"))
    plans = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        plans[name] = kept._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for plan in plans.values() for line in plan.splitlines() if "Filter" in line.split("(")[0]]
    assert not any("regexp_extract_all" in line or "array_except" in line for line in filters)
    assert plans["language"].count("ArrowEvalPython") == 1
    out = corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.drop_repeated_lines(spark, docs, ""), "").collect()
    assert {r.doc_id: (r.text, r.n_chars) for r in out} == {
        0: (passage, len(passage)), 2: (lines, len(lines)), 4: ("last", 4), 5: (None, None), 7: ("12", 2)}


def test_seeds_are_dealt_once(spark):
    """Finding the first holders of seeds and joining them read one shuffle."""
    seeds = spark.createDataFrame([(1, 7, 70), (2, 8, 70), (2, 9, 71)], "id long, place long, seed long").repartition(2)
    kept = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = passages.with_source(seeds)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert {tuple(r) for r in found.select("id", "place", "source_id", "source_place").collect()} == {(1, 7, 1, 7), (2, 8, 1, 7)}
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    assert len([line for line in plan.split("\n") if "Exchange hashpartitioning(seed" in line and "Reused" not in line]) == 1


def test_passages_are_found_and_cut(spark):
    shared = prose(6, 80)
    changed = shared[:40] + ["other"] + shared[41:]
    texts = [" ".join(prose(7, 60) + shared + prose(8, 60)), " ".join(prose(9, 30) + changed + prose(10, 30)),
             " ".join(prose(11, 100)), " ".join(prose(12, 60) + shared[:40]), *ODD]
    docs = frame(spark, texts)
    found = passages.repeated_passages(docs).collect()
    assert [(r.id, r.first_word, r.n_words, r.source_id, r.source_first_word) for r in found] == [(1, 30, 80, 0, 60)]
    out = {r.doc_id: r.text for r in passages.drop_repeated_passages(docs).collect()}
    assert out == dict(enumerate(texts)) | {1: " ".join(prose(9, 30) + prose(10, 30))}


def test_passages_are_found_with_every_seventh_word_changed(spark):
    texts = []
    for i in range(20):
        shared = prose(100 + i, 76)
        changed = [f"new{k}" if k % 7 == 6 else word for k, word in enumerate(shared)]
        texts += [" ".join(prose(200 + i, 60) + shared + prose(300 + i, 60)), " ".join(prose(400 + i, 60) + changed + prose(500 + i, 60))]
    found = {(r.id, r.source_id) for r in passages.repeated_passages(frame(spark, texts)).collect()}
    assert found == {(i + 1, i) for i in range(0, 40, 2)}


@pytest.mark.parametrize("overlap", [0, 30])
def test_passages_with_parts_in_different_earlier_documents(spark, overlap):
    shared = prose(20, 60)
    texts = [" ".join(prose(30 + i, 40) + part + prose(40 + i, 40)) for i, part in enumerate(
        [shared[:30 + overlap // 2], shared[30 - overlap // 2:], shared, shared])]
    found = passages.repeated_passages(frame(spark, texts)).collect()
    assert [(r.id, r.first_word, r.n_words, r.source_id, r.source_first_word) for r in found] == [(3, 40, 60, 2, 40)]


@pytest.mark.parametrize("text", ["\\### a: </turn> ok", "\\", "</turn>\n### x: y", "", None])
def test_chat_examples_read_back(spark, text):
    # A made-up conversation whose texts hold the template's own control strings.
    turns = [(1, 0, "user", text), (1, 1, "assistant", text), (1, 2, "a: b", "x"), (1, 3, "assistant", "end"), (1, 4, None, "bye"), (2, 0, "user", "q")]
    rows = chat.reply_examples(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    rows = rows.withColumn("turns", chat.read_turns(F.col("formatted"))).orderBy("conv_id", "example").collect()
    assert [(r.conv_id, r.example, len(r.turns)) for r in rows] == [(1, 1, 2), (1, 2, 4), (1, 3, 5), (2, 1, 1)]
    assert [tuple(t) for t in rows[2].turns] == [(role or "", said or "") for _, _, role, said in turns[:5]]
    assert rows[1].formatted[rows[1].loss_start:][:rows[1].loss_length] == "end" and rows[2].loss_length == 0
