"""Standard names and stock reports on small rows made up for the tests."""

import datetime as dt
import random
import re
import unicodedata
from collections import Counter

from shelfcast.operators.names import standard_names
from shelfcast.operators.stock import assortment_gaps, suspected_stockouts
from tests.helpers import clean_frame

DAY = dt.datetime(2024, 6, 3, 10)


def words_of(memo):
    text = memo.lower()
    words = [w for w in re.split(r"[ \t\r\n]+", text) if w]
    if words and words[-1].endswith(")") and "(" in text:
        words = [w for w in re.split(r"[ \t\r\n]+", text[:text.rindex("(")]) if w]
    return tuple(words)


def slip(a, b):
    """Whether one of all edits of one character, or of two neighbours, turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    apart = [i for i in range(len(a)) if a[i] != b[i]]
    return len(apart) == 1 or (len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]])


def alike(a, b):
    def spelled(w):
        return len(w) >= 5 and not any(unicodedata.category(c) == "Nd" for c in w)
    return len(a) == len(b) and all(x == y or (len(x) + 1 >= len(y) and spelled(x) and spelled(y) and slip(x, y)) for x, y in zip(a, b))


def expected_names(lines):
    """(product, memo) to (lines, standard name, main) by comparing every pair of names."""
    typed = Counter((p, m) for p, m in lines if p != "N/A" and m is not None and words_of(m))
    out = {}
    for product in {p for p, _ in typed}:
        memos = [m for p, m in typed if p == product]
        group = {m: i for i, m in enumerate(memos)}
        for a in memos:
            for b in memos:
                if group[a] != group[b] and (alike(words_of(a), words_of(b)) or alike(words_of(b), words_of(a))):
                    old = group[b]
                    group = {m: group[a] if g == old else g for m, g in group.items()}
        names = {g: min((m for m in memos if group[m] == g), key=lambda m: (-typed[product, m], m.encode())) for g in set(group.values())}
        main = min(names, key=lambda g: (-sum(typed[product, m] for m in memos if group[m] == g), names[g].encode()))
        out |= {(product, m): (typed[product, m], names[group[m]], group[m] == main) for m in memos}
    return out


def test_names_equal_comparing_every_pair(spark):
    rng = random.Random(9)
    bases = ["Basmati Rice 5kg", "Basmati Rice 10kg", "Masala Chai", "Toor Dal", "Extraordinarily" * 3 + " good", "Chilli पाउडर", "Tea", "Green Lentils"]
    lines = [("A1", None), ("A1", ""), ("A1", " \t"), ("A1", "(only a remark)"), ("N/A", "Bag"), ("B2", "Rice)"), ("B2", "rice )"), ("B2", "x" * 3000)]
    for _ in range(900):
        text = rng.choice(bases)
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            at = rng.randrange(len(text) - 1)
            text = rng.choice([text[:at] + text[at + 1:], text[:at] + rng.choice("aek7") + text[at:], text[:at] + text[at + 1] + text[at] + text[at + 2:]])
        lines.append((rng.choice("AB") + "1", rng.choice([text, text.upper(), text + "  ", text + " (sale)", text.replace(" ", "\n")])))
    rows = [(i, DAY, product, memo, 1.0) for i, (product, memo) in enumerate(lines)]
    got = {(r.product, r.memo): (r.lines, r.standard_name, r.is_main) for r in standard_names(clean_frame(spark, rows)).collect()}
    assert got == expected_names(lines)
    assert standard_names(clean_frame(spark, rows).limit(0)).count() == 0


def test_closed_days_do_not_lengthen_a_pause(spark):
    trading = [k for k in range(60) if k % 7 != 6]
    rows = [(i, DAY + dt.timedelta(days=k), "OTHER1", "m", 1.0) for i, k in enumerate(trading)]
    rows += [(100 + i, DAY + dt.timedelta(days=k), "RICE1", "m", 2.0) for i, k in enumerate(trading[:30])]
    rows += [(200, DAY + dt.timedelta(days=trading[40]), "RICE1", "m", 2.0), (201, DAY + dt.timedelta(days=trading[35]), "RICE1", "back", -2.0)]
    found = suspected_stockouts(clean_frame(spark, rows), max_chance=0.01).orderBy("first_day").collect()
    spans = [(trading[30], trading[39], 10, False), (trading[41], trading[-1], len(trading) - 41, True)]
    assert [(r.first_day, r.last_day, r.pause_days, r.is_open) for r in found] == [
        ((DAY + dt.timedelta(days=a)).date(), (DAY + dt.timedelta(days=b)).date(), n, is_open) for a, b, n, is_open in spans]
    assert abs(found[0].missed_qty - 10 * 62 / len(trading)) < 1e-9


def test_a_product_sold_everywhere_is_no_gap(spark):
    rows = [(1, DAY, "A1", "m", 5.0, "s1"), (2, DAY, "A1", "m", 1.0, "s2"), (3, DAY, "B1", "m", 6.0, "s1"), (4, DAY, "N/A", "m", 6.0, "s3"),
            (5, DAY - dt.timedelta(days=300), "B1", "m", 1.0, "s2"), (6, DAY - dt.timedelta(days=300), "OLD1", "m", 1.0, "s2")]
    assert [tuple(r) for r in assortment_gaps(clean_frame(spark, rows)).collect()] == [("s2", "B1", 1, 6.0, 3.0, True)]
