import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.corrections import TXN_KEY, counted_versions, latest_versions, merge_versions, version_rows
from shelfcast.sources.files import ForecastFileMissing, read_forecast, write_clean_ledger, write_forecast
from shelfcast.sources.versioned import VersionedTable
from shelfcast.sources.ledger import load_ledger
from shelfcast.schema import FORECAST_SCHEMA
from shelfcast.streaming import ledger_stream as S
from shelfcast.plans import cleaning, ranking


def test_forecast_round_trip(spark, scratch):
    # Made-up names with commas, quotes, padding and non-Latin letters.
    rows = [("s1", dt.date(2025, 1, 6), "AAA1", 'Atta, "chakki" 10 kg', 3),
            ("s1", dt.date(2025, 1, 6), "BBB2", "  padded  ", -1),
            ("s2", dt.date(2025, 1, 13), "CCC3", None, None),
            ("s2", dt.date(2025, 1, 13), "DDD4", "", 0),
            ("s2", dt.date(2025, 1, 13), "EEE5", "मसाला चाय", 12),
            ("s2", dt.date(2025, 1, 13), "FFF6", "null", 1),
            ("s2", dt.date(2025, 1, 13), "GGG7", "two\nlines", 2)]
    df = spark.createDataFrame(rows, FORECAST_SCHEMA)
    path = os.path.join(scratch, "forecast.csv")
    json_path = write_forecast(df, path)
    assert json_path.endswith("forecast.json") and os.path.isdir(json_path)
    back = read_forecast(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    js = spark.read.schema(FORECAST_SCHEMA).json(json_path)
    assert sorted(map(tuple, js.collect()), key=str) == sorted(rows, key=str)


def test_empty_forecast_keeps_schema(spark, scratch):
    empty = spark.createDataFrame([], FORECAST_SCHEMA)
    path = os.path.join(scratch, "empty.csv")
    write_forecast(empty, path, os.path.join(scratch, "empty-records"))
    assert read_forecast(spark, path).count() == 0
    assert os.path.isdir(os.path.join(path, "_schema"))


def test_missing_forecast_is_an_error(spark, scratch):
    with pytest.raises(ForecastFileMissing):
        read_forecast(spark, os.path.join(scratch, "never-written.csv"))


def test_clean_ledger_written_per_store_in_order(spark, small_dir, scratch):
    clean = cleaning.cleaned(spark, small_dir)
    out = os.path.join(scratch, "clean")
    write_clean_ledger(clean, out)
    stores = sorted(os.listdir(out))
    assert all(s.startswith("store=") for s in stores if not s.startswith("_"))
    one = [s for s in stores if s.startswith("store=")][0]
    back = (spark.read.option("header", True).csv(os.path.join(out, one))
            .select("sale_ts", "line_id").collect())
    keys = [(r.sale_ts, int(r.line_id)) for r in back]
    assert keys == sorted(keys) and len(keys) > 0


def _norm(v):
    if isinstance(v, float):
        return "NaN" if v != v else round(v, 9)
    return v


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=str)


def test_upsert_is_idempotent_and_order_free(spark, small_dir):
    ledger = load_ledger(spark, small_dir)
    want = _rows(latest_versions(ledger))
    parts = ledger.randomSplit([0.5, 0.3, 0.2], seed=7)
    table = version_rows(ledger.limit(0))
    for part in [parts[2], parts[0], parts[1], parts[0]]:
        table = merge_versions(table.unionByName(version_rows(part)), TXN_KEY).checkpoint()
    assert _rows(counted_versions(table).select(*latest_versions(ledger).columns)) == want


def test_a_small_batch_leaves_other_buckets_alone(spark, small_dir, scratch):
    ledger = load_ledger(spark, small_dir)
    table = VersionedTable(spark, scratch, buckets=8)
    table.upsert(version_rows(ledger), TXN_KEY, merge_versions)
    before = table._parts()
    line = ledger.orderBy("line_id").limit(1)
    newer = line.withColumns({"line_id": F.lit(-1).cast("bigint"), "exported_at": F.col("exported_at") + F.expr("INTERVAL 900 DAYS")})
    table.upsert(version_rows(newer), TXN_KEY, merge_versions)
    after = table._parts()
    assert len(before) == 9 and sum(before[n] != after[n] for n in before) == 1
    assert _rows(counted_versions(table.read())) == _rows(counted_versions(merge_versions(version_rows(ledger.unionByName(newer)), TXN_KEY)))
    assert _rows(counted_versions(table.read(1)).select(*latest_versions(ledger).columns)) == _rows(latest_versions(ledger))


def test_several_tasks_merge_a_large_bucket(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr("shelfcast.sources.versioned.PIECE_ROWS", 50, raising=False)
    ledger = load_ledger(spark, small_dir)
    table = VersionedTable(spark, scratch, buckets=1)
    for rows in (ledger.where("line_id % 3 = 0"), ledger):
        table.upsert(version_rows(rows), TXN_KEY, merge_versions)
        assert len(table.read().inputFiles()) > 1
    assert _rows(counted_versions(table.read()).select(*latest_versions(ledger).columns)) == _rows(latest_versions(ledger))


def test_a_write_that_dies_leaves_the_old_version(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    table = VersionedTable(spark, scratch, buckets=2)

    def first(met, by):
        return met.groupBy(*by).agg(F.min("v").alias("v"))

    table.upsert(rows, ["k"], first)
    dies = rows.withColumn("v", F.when(F.col("k") == 1, "0").otherwise(F.raise_error(F.lit("lost")).cast("string")))
    with pytest.raises(Exception, match="lost"):
        table.upsert(dies, ["k"], first)
    assert table.versions() == [1] and _rows(table.read()) == [(1, "a"), (2, "b")]
    table.upsert(rows.limit(0), ["k"], first)
    assert table.versions() == [1] and VersionedTable(spark, scratch + "/none").read() is None


def _landing(spark, data_dir, scratch, batches=4):
    """The ledger cut into arrival files by exported_at, returned as a list of frames."""
    ledger = load_ledger(spark, data_dir)
    t = F.unix_timestamp(F.col("exported_at").cast("timestamp"))
    bounds = ledger.select(t.alias("t")).approxQuantile("t", [i / batches for i in range(1, batches)], 0.0)
    batch = F.lit(batches)
    for i, b in reversed(list(enumerate(bounds, start=1))):
        batch = F.when(t <= b, F.lit(i)).otherwise(batch)
    tagged = ledger.withColumn("_b", batch)
    return [tagged.where(F.col("_b") == i).drop("_b") for i in range(1, batches + 1)]


def test_stream_restart_gives_batch_result(spark, small_dir, scratch):
    parts = _landing(spark, small_dir, scratch)
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    tout, tckpt = os.path.join(scratch, "tout"), os.path.join(scratch, "tckpt")
    for p in parts[:2]:
        p.coalesce(1).write.mode("append").parquet(landing)
    S.clean_ledger_stream(spark, landing, out, ckpt)
    S.product_totals_stream(spark, landing, tout, tckpt)
    # A stop, then the rest of the exports and a file loaded a second time.
    for p in parts[2:] + parts[:1]:
        p.coalesce(1).write.mode("append").parquet(landing)
    streamed = S.clean_ledger_stream(spark, landing, out, ckpt)
    totals = S.product_totals_stream(spark, landing, tout, tckpt)
    want = cleaning.clean_ledger(spark, small_dir)
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    want_totals = ranking.quantity_by_product(spark, small_dir)
    assert {(r.store_code, r.product): (round(r.total_qty, 6), r.lines) for r in totals.collect()} == \
        {(r.store_code, r.product): (round(r.total_qty, 6), r.lines) for r in want_totals.collect()}


def test_read_ledger_csv_maps_tokens(spark, scratch):
    from shelfcast.sources.ledger import read_ledger_csv
    # A made-up export with missing tokens, a padded blank and a quoted comma.
    text = ("line_id,store_code,date_text,item,memo,qty,sales_price,amount,extra\n"
            '1,s1,2024-10-07,Rice:BAS10LB,"Basmati, 10lb",4,12.5,50,x\n'
            "2,s1,N/A,NA,  ,NaN,#N/A,nan,y\n")
    path = os.path.join(scratch, "export.csv")
    with open(path, "w") as fh:
        fh.write(text)
    rows = read_ledger_csv(spark, path).orderBy("line_id").collect()
    assert rows[0].memo == "Basmati, 10lb" and rows[0].qty == 4.0 and rows[0].amount == 50.0
    assert rows[1].date_text is None and rows[1].item is None and rows[1].memo == "  "
    assert rows[1].qty is None and rows[1].sales_price is None and rows[1].amount is None


def test_clean_ledger_replaces_only_written_stores(spark, small_dir, scratch):
    clean = cleaning.cleaned(spark, small_dir)
    out = os.path.join(scratch, "clean")
    write_clean_ledger(clean, out)
    stores = sorted(d for d in os.listdir(out) if d.startswith("store="))
    first = stores[0].split("=", 1)[1]
    write_clean_ledger(clean.where(F.col("store_code") == first).limit(3), out)
    assert sorted(d for d in os.listdir(out) if d.startswith("store=")) == stores
    back = spark.read.option("header", True).csv(out)
    counts = {r.store: r["count"] for r in back.groupBy("store").count().collect()}
    assert counts[first] == 3 and sum(counts.values()) > 3


def test_state_streams_restart_to_batch_results(spark, small_dir, scratch):
    from shelfcast.plans import features

    parts = _landing(spark, small_dir, scratch, batches=3)
    landing = os.path.join(scratch, "landing")
    jobs = {
        "active": (S.active_products_stream, features.active_products(spark, small_dir)),
        "top": (S.top_products_stream, ranking.top_products(spark, small_dir)),
        "versions": (S.ledger_versions_stream, cleaning.merge_ledger_corrections(spark, small_dir)),
    }
    parts[0].coalesce(1).write.mode("append").parquet(landing)
    for name, (job, _) in jobs.items():
        job(spark, landing, os.path.join(scratch, name), os.path.join(scratch, name + "-ckpt"))
    for p in parts[1:] + parts[1:2]:
        p.coalesce(1).write.mode("append").parquet(landing)
    for name, (job, want) in jobs.items():
        got = job(spark, landing, os.path.join(scratch, name), os.path.join(scratch, name + "-ckpt"))
        assert _rows(got.select(*want.columns)) == _rows(want), name


def test_corrections_table_upserts(spark, small_dir, scratch):
    table_dir = os.path.join(scratch, "corrections")
    ledger = load_ledger(spark, small_dir)
    late, early = ledger.randomSplit([0.4, 0.6], seed=3)
    cleaning.upsert_ledger_corrections(spark, early, table_dir)
    cleaning.upsert_ledger_corrections(spark, late, table_dir)
    got = cleaning.upsert_ledger_corrections(spark, early, table_dir)
    want = latest_versions(ledger)
    assert _rows(got.select(*want.columns)) == _rows(want)
    assert _rows(cleaning.read_corrected_ledger(spark, table_dir).select(*want.columns)) == _rows(want)


def test_clean_ledger_files(spark, scratch):
    # A made-up export covering each cleaning rule; the id column is line_id.
    text = ("line_id,store_code,date_text,item,memo,qty,sales_price,amount\n"
            "1,s1,2024-10-07,Rice:BAS10LB (bag),Basmati 10lb,4,12.5,50\n"
            "2,s1,2024-09-30,Tea:TICHA,Chai,2,3,6\n"
            "3,s1,2024-10-01,Oil:OIL5L,Oil,,9,9\n"
            "4,s1,2024-10-01,Oil:OIL5L,Oil,1,N/A,9\n"
            "6,s1,2024-10-02,Oil:OIL5L,Store CREDIT,-1,9,-9\n"
            "8,s1,2024-02-30,Oil:OIL5L,Oil,1,9,9\n"
            "9,s1,2024-10-04,Oil:OIL5L,,-2,9,-18\n"
            "10,s1,2024-10-05,,Delivery,1,5,5\n"
            '11,s1,2024-10-06,Pans:PAN12,"12"" pan, steel",1,20,20\n')
    path = os.path.join(scratch, "export.csv")
    with open(path, "w") as fh:
        fh.write(text)
    out = cleaning.clean_ledger_files(spark, path, out_dir=os.path.join(scratch, "clean"),
                                      quarantine_dir=os.path.join(scratch, "rejects"))
    assert [(r.line_id, r.product) for r in out.collect()] == [
        (2, "TICHA"), (9, "OIL5L"), (10, "N/A"), (11, "PAN12"), (1, "BAS10LB")]
    rejects = spark.read.parquet(os.path.join(scratch, "rejects"))
    assert {r.line_id: r.reason for r in rejects.collect()} == {3: "incomplete", 4: "incomplete",
                                                                 6: "credit", 8: "bad_date"}
    assert out.where("line_id = 11").first().memo == '12" pan, steel'


def test_forecast_job_writes_files_even_when_empty(spark, small_dir, scratch):
    from shelfcast.plans import forecast

    csv_path = os.path.join(scratch, "none.csv")
    json_path = os.path.join(scratch, "records")
    out = forecast.forecast_sales(spark, small_dir, "2025-01-07", "2025-01-12", csv_path, json_path)
    assert out.count() == 0
    back = read_forecast(spark, csv_path)
    assert back.count() == 0 and back.columns == [f.name for f in FORECAST_SCHEMA.fields]
    header = [ln for name in os.listdir(csv_path) if name.startswith("part-")
              for ln in open(os.path.join(csv_path, name)).read().splitlines()[:1]]
    assert header and header[0] == "store_code,forecast_date,product,product_name,predicted_qty"
    assert os.path.isdir(json_path) and os.path.isdir(os.path.join(json_path, "_schema"))


def test_written_ledger_keeps_fractions_of_a_second(spark, small_dir, scratch):
    clean = cleaning.cleaned(spark, small_dir).limit(2).withColumn(
        "exported_at", F.expr("timestamp_ntz'2024-10-07 08:30:00.25'"))
    out = os.path.join(scratch, "clean")
    write_clean_ledger(clean, out)
    back = spark.read.option("header", True).csv(out)
    assert {r.exported_at for r in back.collect()} == {"2024-10-07 08:30:00.25"}
    assert all(len(r.sale_ts) == len("2024-10-07 00:00:00") for r in back.collect())


def test_streamed_ledger_keeps_store_codes_as_text(spark, small_dir, scratch):
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    load_ledger(spark, small_dir).withColumn("store_code", F.lit("007")).write.parquet(landing)
    streamed = S.clean_ledger_stream(spark, landing, out, ckpt, max_files_per_trigger=100)
    assert {r.store_code for r in streamed.select("store_code").distinct().collect()} == {"007"}
