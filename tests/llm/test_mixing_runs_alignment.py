"""Source mixing, run search and token alignment against brute force, on small made-up rows."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import alignment, mixing, periodic
from shelfcast.llm.sparse import Rows

SCHEMA = "doc_id bigint, text string, source string, size string, start string, runs string"


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, source, "s", "t", "r") for i, text, source in rows], SCHEMA)


def water_level(sizes, weights, epochs=1.5):
    """Targets by raising one level until all words are given out."""
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        if sum(min(2 * s, level * w) for s, w in zip(sizes, weights)) < epochs * sum(sizes):
            low = level
        else:
            high = level
    return [min(2 * s, high * w) for s, w in zip(sizes, weights)]


def test_mixture_meets_its_targets_evenly(spark):
    rng = random.Random(5)
    names = ["a", "B", "é", "hot", None, "none"]
    rows = [(i, " ".join("w" * rng.randint(1, 60)), rng.choice(names[:5] + ["hot"] * 5)) for i in range(400)]
    rows += [(1000, None, "none"), (1001, " \n", "a"), (1002, "x " * 3000, "hot"), (7, rows[7][1], rows[7][2]), (None, "no id", "a")]
    mixture = mixing.mix_documents(frame(spark, rows), block_words=50)
    docs, schedule = mixture.documents.collect(), mixture.schedule.collect()
    assert Counter((r.id, r.size) for r in docs) == Counter((i, len((t or "").split())) for i, t, _ in rows)
    order = sorted({s for _, _, s in rows}, key=lambda s: (s is None, (s or "").encode()))
    sizes = [sum(len((t or "").split()) for _, t, s in rows if s == name) for name in order]
    targets = {r.nth: r.target for r in docs}
    assert [round(targets[k + 1], 3) for k in range(len(order))] == [round(t, 3) for t in water_level(sizes, [5, 2, 1, 5, 2, 1])]
    taken = Counter()
    for r in schedule:
        taken[r.nth] += r.n_words
    assert all(taken[n] == int(target) for n, target in targets.items())
    # Every word of a source is taken equally often, or once more.
    times = {}
    for r in schedule:
        for word in range(r.start + r.first_word, r.start + r.first_word + r.n_words):
            times[r.nth, word] = times.get((r.nth, word), 0) + 1
    for n, size in enumerate(sizes, 1):
        counts = {times.get((n, word), 0) for word in range(size)}
        assert not counts or max(counts) - min(counts) <= 1
    # Any stretch from the beginning holds the sources nearly in proportion.
    slots = {(r.slot, r.nth) for r in schedule}
    for part in (4, 2):
        for n, count in Counter(n for _, n in slots).items():
            early = sum(slot < len(slots) / part and m == n for slot, m in slots)
            assert abs(early - count / part) <= 4
    again = mixing.mix_documents(frame(spark, rows[::-1]).repartition(7), block_words=50).schedule
    assert Counter(map(tuple, schedule)) == Counter(map(tuple, again.collect()))


def test_mixture_of_nothing(spark):
    for rows in ([], [(1, None, "a"), (2, "", None)]):
        mixture = mixing.mix_documents(frame(spark, rows))
        assert mixture.documents.count() == len(rows) and mixture.schedule.count() == 0


def all_runs(words):
    """Runs found by trying every period at every place."""
    found = set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run = words[i:j + q]
            if len(run) >= max(6, 4 * q) and not any(run[r:] == run[:-r] for r in range(1, q)):
                found.add((i, len(run), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(2)
    found = 0
    for _ in range(1500):
        words = []
        while len(words) < rng.randint(0, 70):
            words += [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(1, 6))] * rng.choice([1, 1, 4, 5, 6])
        runs = [tuple(r) for r in periodic.find_runs(np.array(words, dtype=np.int64)).tolist()]
        assert runs == all_runs(words), words
        found += len(runs)
    assert found > 1000


def test_long_runs_are_cut_to_one_round(spark):
    rng = random.Random(8)
    base = [f"w{rng.randrange(900)}" for _ in range(3000)]
    texts = [None, "", " \n", "a b a b a b a", "a b a b a b a b", "x" + " a" * 6 + "\na b", "é\x0b" * 5, "no break " * 7, " ".join(base * 5 + base[:9])]
    docs = frame(spark, [(i, t, "s") for i, t in enumerate(texts)] + [(4, texts[4], "s"), (None, texts[4], "s")])
    out = {r.doc_id: r for r in periodic.collapse_runs(docs).collect()}
    assert [out[i].text for i in range(8)] == [None, "", "", "a b a b a b a", "a b", "x a b", "é é é é é", "no break"]
    assert out[8].text == " ".join(base) and [tuple(r) for r in out[8].runs] == [(0, 15009, 3000)] and out[8].source == "s"
    report = {r.doc_id: r for r in periodic.run_report(docs).collect()}
    assert (report[5].start, report[5].length, report[5].period, report[5].exponent_milli) == (1, 7, 1, 7000)
    assert report[4].runs_sha256 == hashlib.sha256(b"0,8,2\n").hexdigest() == report[None].runs_sha256
    assert report[0].n_runs == 0 and report[0].length is None and report[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic.run_report(docs.limit(0)).count() == 0


def test_row_products_equal_dense_ones():
    rng = np.random.default_rng(4)
    for _ in range(50):
        a, b = rng.integers(-2, 3, (7, 5)) * (rng.random((7, 5)) < .4), rng.integers(-2, 3, (5, 6)) * (rng.random((5, 6)) < .4)
        sparse = [Rows.of(*np.nonzero(m), m[np.nonzero(m)], *m.shape) for m in (a, b)]
        product = sparse[0].times(sparse[1])
        dense = np.zeros((7, 6), dtype=int)
        dense[product.row_numbers, product.columns] = product.values
        assert (dense == a @ b).all() and (sparse[0].transposed().lengths == (a != 0).sum(axis=0)).all()


def groups_of(text, a, b):
    """Groups of both tokenizers' ids by walking along the bytes; none if a tokenizer changes the text."""
    if not text:
        return []
    ids = [t.encode(text).tolist() for t in (a, b)]
    if any(b"".join(t.token_bytes[i] for i in found) != b" " + text.encode() for t, found in zip((a, b), ids)):
        return []
    groups, group, ends, at = [], ([], []), [0, 0], [0, 0]
    while at[0] < len(ids[0]) or at[1] < len(ids[1]):
        side = int(ends[1] < ends[0])
        token = ids[side][at[side]]
        group[side].append(token)
        ends[side] += len((a, b)[side].token_bytes[token])
        at[side] += 1
        if ends[0] == ends[1]:
            groups.append(group)
            group = ([], [])
    return groups


@pytest.mark.parametrize("chunk_bytes", [60, 4_000_000])
def test_alignment_equals_a_walk_along_the_bytes(spark, monkeypatch, chunk_bytes):
    folder = os.environ["TOKENIZER_DIR"]
    files = [open(os.path.join(folder, name), "rb").read() for name in (alignment.BYTE_PAIRS, alignment.PIECES)]
    a, b = alignment.tokenizers(*files)
    rng = random.Random(6)
    marks = ["a", "b", " ", " ", "  ", "\n", "\t", "é", "漢", "▁", "①", "'s", "1", "\x1c", "　", "the", "ing", "xxxxx", "\x00", "🙂", "<|endoftext|>", "<s>"]
    texts = [None, "", " ", "  ", "one two", "one two"] + ["".join(rng.choices(marks, k=rng.randint(1, 12))) for _ in range(300)] + ["ab" * 20000]
    monkeypatch.setattr(alignment, "CHUNK_BYTES", chunk_bytes)
    out = {r.doc_id: r for r in alignment.aligned_documents(frame(spark, [(i, t, "s") for i, t in enumerate(texts)]), folder).collect()}
    every = [groups_of(t, a, b) for t in texts]
    links = [Counter((x, y) for left, right in groups for x in left for y in right) for groups in every]
    holders = Counter(pair for found in links for pair in found)
    best = {}
    for (x, _), n in holders.items():
        best[x] = max(best.get(x, 0), n)
    for i, (groups, found) in enumerate(zip(every, links)):
        shown = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        assert (out[i].n_a, out[i].n_b, out[i].n_groups, out[i].n_links, out[i].n_best, out[i].count_sum, out[i].groups_sha256) == (
            sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), found.total(),
            sum(n for pair, n in found.items() if holders[pair] == best[pair[0]]), sum(n * holders[pair] for pair, n in found.items()),
            hashlib.sha256(shown.encode()).hexdigest() if groups else ""), texts[i]
    assert alignment.aligned_documents(frame(spark, []), folder).count() == 0


def test_points_are_mirrored_binary_numbers(spark):
    found = [r.p for r in spark.range(8).select("id", mixing.point(F.col("id")).alias("p")).orderBy("id").collect()]
    assert found == [0, .5, .25, .75, .125, .625, .375, .875]
