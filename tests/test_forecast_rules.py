from pyspark.sql import functions as F

from shelfcast.operators import forecast as FC
from shelfcast.operators import features as X
from shelfcast.operators import ranking as R
from tests.helpers import clean_frame
from tests.test_ranking_features import HISTORY

PROBS = {2: 0.70, 3: 0.80, 4: 0.95, 5: 0.95, 7: 0.71, 8: 0.99, 9: 0.10, 10: 0.90, 11: 0.20}


def scored_fixture(spark):
    clean = clean_frame(spark, HISTORY)
    anchors = R.store_anchors(clean)
    active = X.active_products(clean, anchors)
    history = X.active_history(clean, active)
    feats = X.sales_features(history, active, anchors)
    probs = spark.createDataFrame(list(PROBS.items()), "line_id bigint, sell_prob double")
    return feats.join(probs, "line_id"), history


def test_candidates_rank_and_best_line(spark):
    scored, history = scored_fixture(spark)
    cands = FC.filter_candidates(scored)
    ranked = [r.line_id for r in FC.rank_candidates(cands).orderBy("position").collect()]
    assert ranked == [4, 5, 10, 3, 7]
    frames = {r.product: (r.best_line_id, r.days_since_last_sale, r.qty_avg_4, r.max_qty, r.product_name)
              for r in FC.product_frames(history, FC.best_candidate_line(cands)).collect()}
    assert frames == {"AAA1": (4, 0, 3.0, 10.0, "Atta"), "BBB2": (7, 28, 3.0, 5.0, "Beans")}


def test_cap_then_round(spark):
    rows = [(3.2, 10.0), (99.0, 10.0), (9.0, 5.0), (-0.3, 5.0), (-1.2, 5.0), (None, 5.0)]
    df = spark.createDataFrame(rows, "raw_qty double, max_qty double")
    got = [r.predicted_qty for r in FC.cap_and_round(df).collect()]
    assert got == [4, 15, 8, 0, -1, None]


def test_monday_calendar(spark):
    cases = [("2024-10-28", "2024-11-03", ["2024-10-28/44/10"]),
             ("2024-10-28", "2024-11-04", ["2024-10-28/44/10", "2024-11-04/45/11"]),
             ("2024-10-29", "2024-11-03", []), ("2024-11-04", "2024-10-28", []),
             ("2024-12-25", "2025-01-06", ["2024-12-30/1/12", "2025-01-06/2/1"]),
             ("junk", "2025-01-06", []), (None, "2025-01-06", []), ("2024-02-30", "2024-03-30", [])]
    for start, end, want in cases:
        cal = FC.monday_calendar(spark, start, end).orderBy("forecast_date").collect()
        assert [f"{r.forecast_date}/{r.week}/{r.month}" for r in cal] == want, (start, end)


def test_forecast_rows_and_laws(spark):
    scored, history = scored_fixture(spark)
    cal = FC.monday_calendar(spark, "2024-10-28", "2024-11-04")

    def estimate(grid):
        return grid.withColumn("raw_qty", F.col("qty_avg_4") * 3.0)

    out = FC.forecast_from_scored(scored, history, cal, estimate).collect()
    assert len(out) == 4
    got = {(r.product, str(r.forecast_date)): (r.product_name, r.predicted_qty) for r in out}
    assert got[("AAA1", "2024-10-28")] == ("Atta", 9)
    assert got[("BBB2", "2024-11-04")] == ("Beans", 8)


def test_empty_inputs_give_empty_typed_output(spark):
    scored, history = scored_fixture(spark)
    cal = FC.monday_calendar(spark, "2024-10-29", "2024-11-03")
    out = FC.forecast_from_scored(scored, history, cal, lambda g: g.withColumn("raw_qty", F.lit(1.0)))
    assert out.count() == 0
    assert out.columns == ["store_code", "forecast_date", "product", "product_name", "predicted_qty"]
    none = scored.withColumn("sell_prob", F.lit(0.1))
    cal = FC.monday_calendar(spark, "2024-10-28", "2024-11-04")
    assert FC.forecast_from_scored(none, history, cal, lambda g: g.withColumn("raw_qty", F.lit(1.0))).count() == 0
