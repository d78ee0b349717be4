"""Baskets, restated months and replayed requests on small made-up ledgers."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.baskets import bought_together
from shelfcast.operators.corrections import restated_sales
from shelfcast.operators.replay import active_counts, replay_requests
from tests.helpers import raw_frame, raw_row


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_baskets_count_products_once_and_ignore_returns(spark):
    rows = [("s", "1", "A", 1.0), ("s", "1", "A", 2.0), ("s", "1", "B", 1.0), ("s", "2", "A", 1.0), ("s", "2", "B", -1.0),
            ("s", "3", "B", 1.0), ("s", "4", "C", 1.0), ("s", "5", "N/A", 1.0), ("s", None, "C", 1.0), ("s", None, "A", 1.0)]
    lines = spark.createDataFrame(rows, "store_code string, txn_num string, product string, qty double")
    assert [tuple(r) for r in bought_together(lines).collect()] == [("s", "A", "B", 1, 2, 2, 1.0)]
    assert bought_together(lines.limit(0)).isEmpty()


def test_restated_months_use_the_first_and_the_latest_version(spark):
    def version(line, date, amount, exported, txn="1"):
        return raw_row(line, date, "Rice:ABC1", "rice", qty=amount, amount=amount, exported_at=day(exported), txn_num=txn)
    rows = [version(1, "2024-01-05", 10, 7), version(2, "2024-01-05", 99, 14), version(3, "2024-02-05", 4, 21),
            version(4, "2024-01-06", 5, 7, "2"), version(4, "2024-01-06", 5, 7, "2"), version(5, "no date", 1, 7, "3")]
    got = sorted(tuple(r) for r in restated_sales(raw_frame(spark, rows)).collect())
    assert got == [("s1", dt.date(2024, 1, 1), "ABC1", 15.0, 5.0, 15.0, 5.0), ("s1", dt.date(2024, 2, 1), "ABC1", 0.0, 4.0, 0.0, 4.0)]


def test_replayed_requests_see_only_what_was_exported(spark):
    lines = spark.createDataFrame(
        [("s", "A", day(0), day(7)), ("s", "B", day(30), day(35)), ("s", "N/A", day(29), day(50)), ("s", "C", day(60), day(35))],
        "store_code string, product string, sale_ts timestamp_ntz, exported_at timestamp_ntz")
    asked = spark.createDataFrame([(i, "s", day(d)) for i, d in enumerate([6, 7, 36, 50, 60])] + [(9, "t", day(99))],
                                  "request_id int, store_code string, submitted_at timestamp_ntz")
    got = {r[0]: tuple(r)[2:] for r in replay_requests(asked, lines).collect()}
    assert got == {0: (0, None, 0, 0), 1: (1, day(0), 1, 0), 2: (2, day(30), 1, 1), 3: (3, day(30), 1, 0),
                   4: (4, day(60), 1, 0), 9: (0, None, 0, 0)}


def test_active_products_of_every_state_equal_a_plain_count(spark):
    rng, span = random.Random(3), dt.timedelta(days=28)
    known = [(s, rng.choice(["A", "B", "C", "N/A"]), day(d), day(d + rng.choice([0, 3, 3, 40, 90])))
             for s in "st" for d in rng.choices(range(0, 400, 3), k=60)]
    lines = spark.createDataFrame(known, "store_code string, product string, sale_ts timestamp_ntz, exported_at timestamp_ntz")
    history = lines.groupBy("store_code", "product", F.col("exported_at").alias("known_at")).agg(F.max("sale_ts").alias("last_ts"))
    moments = {(s, at) for s, _, _, at in known}
    anchors = {(s, at): max(sold for s2, _, sold, by in known if s2 == s and by <= at) for s, at in moments}
    states = spark.createDataFrame([(*k, v) for k, v in anchors.items()], "store_code string, known_at timestamp_ntz, anchor_ts timestamp_ntz")
    got = {(r.store_code, r.known_at): r.active_products for r in active_counts(history, states, F.expr("INTERVAL 28 DAYS")).collect()}
    assert got == {(s, at): len({p for s2, p, sold, by in known if s2 == s and by <= at and sold >= anchors[s, at] - span})
                   for s, at in moments}
