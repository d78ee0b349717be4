"""Column expressions against straightforward Python versions of the same rules, on random text."""

import datetime as dt
import random
import re

from shelfcast.functions import parse_sale_ts, product_code

KNOWN = ["TIGIN", "TICAR", "TICHA"]
CODE = re.compile(r"[A-Za-z]{3,5}\d+[A-Za-z]*")
ALPHABET = list("ABCDTIGNHRabcxyz") + list("0123456789") + ["٣", "３", "𝟘", " ", ":", "-", "(", ")"]


def python_code(item):
    if not isinstance(item, str):
        return "N/A"
    for code in KNOWN:
        if code in item:
            return code
    m = CODE.search(item)
    return m.group(0) if m else "N/A"


def python_date(text):
    if text is None:
        return None
    forms = [(r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
             (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y")]
    for pattern, fmt in forms:
        if re.fullmatch(pattern, text, flags=re.ASCII):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def test_product_code_matches_python(spark):
    rnd = random.Random(11)
    items = ["".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 14))) for _ in range(600)]
    items += [rnd.choice(KNOWN)[: rnd.randint(2, 5)] + "".join(rnd.choice(ALPHABET) for _ in range(4))
              for _ in range(100)] + [None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "i int, item string")
    got = {r.i: r.code for r in df.select("i", product_code("item").alias("code")).collect()}
    assert got == {i: python_code(t) for i, t in enumerate(items)}


def test_sale_dates_match_python(spark):
    rnd = random.Random(13)

    def two(n):
        return f"{n:02d}"

    texts = []
    for _ in range(800):
        y, m, d = rnd.randint(1999, 2031), rnd.randint(0, 13), rnd.randint(0, 32)
        h, mi, s = rnd.randint(0, 25), rnd.randint(0, 61), rnd.randint(0, 61)
        texts.append(rnd.choice([
            f"{y}-{two(m)}-{two(d)}", f"{y}-{two(m)}-{two(d)} {two(h)}:{two(mi)}:{two(s)}",
            f"{m}/{d}/{y}", f"{two(m)}/{two(d)}/{y}", f"{d}/{m}/{y}", f"{y}-{m}-{d}",
            f" {y}-{two(m)}-{two(d)}", f"{y}/{two(m)}/{two(d)}", f"{y}-{two(m)}-{two(d)}T00:00:00"]))
    texts.append(None)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.ts for r in df.select("i", parse_sale_ts("t").alias("ts")).collect()}
    assert got == {i: python_date(t) for i, t in enumerate(texts)}
