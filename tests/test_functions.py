import datetime as dt

import pytest

from shelfcast.functions import known_code, null_missing_tokens, parse_sale_ts, product_code

DATES = [
    ("2024-10-07", dt.datetime(2024, 10, 7)),
    ("2024-10-07 13:05:09", dt.datetime(2024, 10, 7, 13, 5, 9)),
    ("1/4/2023", dt.datetime(2023, 1, 4)),
    ("03/04/2024", dt.datetime(2024, 3, 4)),
    ("12/31/2024", dt.datetime(2024, 12, 31)),
    ("28/10/2024", None),
    ("2024-02-30", None),
    ("2024-02-29", dt.datetime(2024, 2, 29)),
    ("2023-02-29", None),
    ("2024-10-07 24:00:00", None),
    ("2024-10-07 23:59:60", None),
    (" 2024-10-07", None),
    ("2024-10-07 ", None),
    ("2024-1-07", None),
    ("not a date", None),
    ("TBD", None),
    ("", None),
    (None, None),
]


def test_parse_sale_ts(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = [r[0] for r in df.select(parse_sale_ts("t")).collect()]
    assert got == [want for _, want in DATES]


CODES = [
    ("Rice:BAS10LB (bag)", "BAS10LB"),
    ("TICHA TIGIN", "TIGIN"),
    ("ABC12 TICAR", "TICAR"),
    ("ARTICHAUT", "TICHA"),
    ("tigin", "N/A"),
    ("ABCDEFG12x", "CDEFG12x"),
    ("QWERTYU12x", "ERTYU12x"),
    ("AB12", "N/A"),
    ("abc1d2", "abc1d"),
    ("ABC 12", "N/A"),
    ("ABC12 XYZ34", "ABC12"),
    ("ABC١٢", "ABC١٢"),
    ("Frozen:KULFI３０", "KULFI３０"),
    ("misc12 tea", "misc12"),
    ("Grocery:RICE20KG", "RICE20KG"),
    ("   ", "N/A"),
    ("", "N/A"),
    (None, "N/A"),
]


def test_product_code(spark):
    df = spark.createDataFrame([(t,) for t, _ in CODES], "item string")
    got = [r[0] for r in df.select(product_code("item")).collect()]
    assert got == [want for _, want in CODES]


@pytest.mark.parametrize("item,want", [("TICHA TIGIN duo", "TIGIN"), ("PARTICHAI", "TICHA"),
                                       ("tigin", None), (None, None), ("Tea:TICAR", "TICAR")])
def test_known_code(spark, item, want):
    df = spark.createDataFrame([(item,)], "item string")
    assert df.select(known_code("item")).first()[0] == want


def test_missing_tokens_exact(spark):
    vals = ["N/A", "n/a", "na", "  ", "", "NULL", "null ", "None", "x", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(null_missing_tokens("v")).collect()]
    assert got == [None, None, "na", "  ", None, None, "null ", None, "x", None]


def test_iso_week_and_month(spark):
    from shelfcast.functions import iso_week, month_of
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2021, 1, 3),)], "d date")
    assert [tuple(r) for r in df.select(iso_week("d"), month_of("d")).collect()] == [(1, 12), (53, 1)]


def test_whole_days(spark):
    from shelfcast.functions import whole_days_between
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 3, 11, 59)),
                                (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 29))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(whole_days_between("a", "b")).collect()] == [1, 28]
