import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.operators import features as X
from shelfcast.operators import ranking as R
from shelfcast.operators import sizing
from shelfcast.operators.ordering import number_within
from tests.helpers import clean_frame

D = dt.datetime
HISTORY = [
    (1, D(2024, 4, 27), "CCC3", "Cumin", 100),
    (2, D(2024, 4, 28), "BBB2", "Beans", 5),
    (3, D(2024, 9, 2), "AAA1", "Atta", 2),
    (4, D(2024, 9, 9), "AAA1", "Atta", 4),
    (5, D(2024, 9, 16), "AAA1", "Atta", 6),
    (6, D(2024, 9, 29), "CCC3", "Cumin", 6),
    (7, D(2024, 9, 30), "BBB2", "Beans 2kg", 1),
    (8, D(2024, 10, 14), "DDD4", "Dal", 1),
    (9, D(2024, 10, 14), "DDD4", "Dal", 1),
    (10, D(2024, 10, 21), "AAA1", "Atta", 8),
    (11, D(2024, 10, 28), "AAA1", "Atta", 10),
    (12, D(2024, 10, 28), "N/A", "Delivery", 9),
]


def test_best_sellers(spark):
    clean = clean_frame(spark, HISTORY)
    got = sorted((r.product, r.total_qty, r.memo) for r in R.best_sellers(clean).collect())
    assert got == [("AAA1", 30.0, "Atta"), ("BBB2", 6.0, "Beans"), ("BBB2", 6.0, "Beans 2kg"),
                   ("CCC3", 6.0, "Cumin"), ("DDD4", 2.0, "Dal")]
    top2 = sorted((r.product, r.memo) for r in R.best_sellers(clean, k=2).collect())
    assert top2 == [("AAA1", "Atta"), ("BBB2", "Beans"), ("BBB2", "Beans 2kg")]


def test_six_month_window_clamps_month_end(spark):
    rows = [(1, D(2024, 8, 31, 10), "AAA1", "a", 1), (2, D(2024, 2, 29, 10), "AAA1", "a", 1),
            (3, D(2024, 2, 29, 9, 59), "AAA1", "a", 1)]
    clean = clean_frame(spark, rows)
    kept = {r.line_id for r in R.trailing_months(clean, R.store_anchors(clean)).collect()}
    assert kept == {1, 2}


def test_features_fixture(spark):
    clean = clean_frame(spark, HISTORY)
    anchors = R.store_anchors(clean)
    active = X.active_products(clean, anchors)
    history = X.active_history(clean, active)
    feats = X.sales_features(history, active, anchors)
    got = sorted((r.line_id, r.product_idx, r.days_since_last_sale, r.qty_sum_4, r.qty_avg_4, r.week,
                  r.month, r.label) for r in feats.collect())
    assert got == [
        (2, 1, 28, 5.0, 5.0, 17, 4, 1), (3, 0, 0, 2.0, 2.0, 36, 9, 1), (4, 0, 0, 6.0, 3.0, 37, 9, 1),
        (5, 0, 0, 12.0, 4.0, 38, 9, 1), (7, 1, 28, 6.0, 3.0, 40, 9, 0), (8, 2, 14, 1.0, 1.0, 42, 10, 1),
        (9, 2, 14, 2.0, 1.0, 42, 10, 0), (10, 0, 0, 20.0, 5.0, 43, 10, 1),
        (11, 0, 0, 28.0, 7.0, 44, 10, 0)]
    names = {r.product: r.product_name for r in X.first_product_name(history).collect()}
    assert names == {"AAA1": "Atta", "BBB2": "Beans", "DDD4": "Dal"}


def test_numbering_matches_a_window_under_skew(spark):
    # One hot group holds most rows, and order keys repeat across groups.
    rows = [(i, "hot" if i % 4 else f"g{i % 7}", i % 13) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, grp string, t int").repartition(9)
    got = number_within(df, ["grp"], ["t", "id"], num_partitions=6)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("grp").orderBy("t", "id")))
    assert sorted(map(tuple, got.select("id", "seq").collect())) == \
        sorted(map(tuple, want.select("id", "seq").collect()))


def test_rolling_frames_match_window_brute_force(spark):
    rows = [(i, D(2024, 1, 1) + dt.timedelta(days=(i * 7) % 40), "HOT1" if i % 3 else f"P{i % 5}1",
             "m", float((i * 37) % 11) - 2.0) for i in range(400)]
    clean = clean_frame(spark, rows)
    anchors = R.store_anchors(clean)
    active = X.active_products(clean, anchors)
    history = X.active_history(clean, active)
    frames = X.rolling_frames(history, anchors)
    w = Window.partitionBy("store_code", "product").orderBy("sale_ts", "line_id")
    brute = history.select(
        "line_id", F.sum("qty").over(w.rowsBetween(-3, 0)).alias("s"),
        F.avg("qty").over(w.rowsBetween(-3, 0)).alias("a"),
        F.when(F.lead("line_id").over(w).isNotNull(), 1).otherwise(0).alias("l"))
    want = {r.line_id: (round(r.s, 9), round(r.a, 9), r.l) for r in brute.collect()}
    got = {r.line_id: (round(r.qty_sum_4, 9), round(r.qty_avg_4, 9), r.label) for r in frames.collect()}
    assert got == want


def test_memo_variants_and_monthly_counts(spark):
    clean = clean_frame(spark, HISTORY)
    variants = {r.product: r.memo_count for r in R.memo_variants(R.product_names(clean)).collect()}
    assert variants == {"BBB2": 2}
    monthly = {(r.month_start.month, r.products, r.lines)
               for r in R.approx_monthly_products(clean).collect()}
    assert monthly == {(4, 2.0, 2), (9, 3.0, 5), (10, 2.0, 5)}


def test_long_histories_are_framed_across_blocks_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(X, "BLOCK_LINES", 7)
    monkeypatch.setattr(sizing, "LINES_PER_TASK", 10)
    start = dt.datetime(2024, 1, 1)
    history = clean_frame(spark, [(i, start + dt.timedelta(days=i), "AAA1", "a", i % 5 + 0.25) for i in range(100)])
    frames = X.rolling_frames(history, R.store_anchors(history))
    assert frames.rdd.getNumPartitions() == 10
    qty = [i % 5 + 0.25 for i in range(100)]
    got = {r.line_id: (r.qty_sum_4, r.label) for r in frames.collect()}
    assert got == {i: (sum(qty[max(i - 3, 0):i + 1][1:], qty[max(i - 3, 0)]), int(i < 99)) for i in range(100)}


def test_features_of_a_long_history_are_joined_in_more_tasks(spark, monkeypatch):
    start = dt.datetime(2024, 1, 1)
    clean = clean_frame(spark, [(i, start + dt.timedelta(days=i // 5), f"ABC{i % 5}", None, i % 7) for i in range(200)])

    def tables():
        anchors = R.store_anchors(clean)
        active = X.active_products(clean, anchors)
        history = X.active_history(clean, active)
        return history, X.sales_features(history, active, anchors)

    want = [sorted(map(tuple, table.drop("memo").collect())) for table in tables()]
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    monkeypatch.setattr(sizing, "LINES_PER_TASK", 20)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        long = tables()
        assert [table.rdd.getNumPartitions() for table in long] == [10, 10]
        assert all("ShuffledHashJoin [store_code" in table._jdf.queryExecution().executedPlan().toString() for table in long)
        assert [sorted(map(tuple, table.drop("memo").collect())) for table in long] == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
