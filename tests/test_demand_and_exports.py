"""Weekly demand, its ranges, and the import of store exports, on small rows made up for the tests."""

import csv
import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import demand as D
from shelfcast.plans import demand, exports
from shelfcast.schema import SchemaError
from shelfcast.sources.files import write_clean_ledger
from tests.helpers import clean_frame

SUNDAY = dt.datetime(2024, 12, 29, 18)


def weekly_sales(quantities, product, store="s1", last=SUNDAY):
    """One line a week, the last quantity in the last week."""
    return [(last - dt.timedelta(weeks=k), product, product, float(q), store) for k, q in enumerate(reversed(quantities)) if q]


def ledger(spark, sales):
    return clean_frame(spark, [(i, t, p, m, q, s) for i, (t, p, m, q, s) in enumerate(sales)])


@pytest.mark.parametrize("last", [SUNDAY, dt.datetime(2024, 12, 25, 9)])
def test_steady_sales_are_forecast_as_they_are(spark, last):
    sales = [row for n in (1, 7.5, 400) for row in weekly_sales([n] * 104, f"P{n}", last=last)]
    rows = demand.demand_of(ledger(spark, sales)).collect()
    assert {(r.forecast_date, r.product): (round(r.predicted_qty, 9), r.recent_qty) for r in rows} == {
        (dt.date(2024, 12, 30) + dt.timedelta(weeks=k), f"P{n}"): (n, n) for n in (1, 7.5, 400) for k in range(4)}
    held = demand.ranges_of(ledger(spark, sales)).collect()
    assert len(held) == 12 and all(r.low_qty == r.high_qty == float(r.product[1:]) for r in held)


def test_series_hold_every_whole_week(spark):
    rng = random.Random(3)
    sold = {f"P{k}": [rng.choice([0, 0, 2, 5, -1]) for _ in range(rng.randint(1, 130))] + [3] for k in range(12)}
    sales = [row for p, q in sold.items() for row in weekly_sales(q, p)]
    sales += [(SUNDAY, "N/A", "x", 9.0, "s1"), (SUNDAY - dt.timedelta(days=40), "OLD", "x", 9.0, "s1"), (SUNDAY, "NEW", "x", 2.0, "s2")]
    sales += [(SUNDAY - dt.timedelta(days=3), "LATE", "x", 4.0, "s3"), (SUNDAY - dt.timedelta(days=4), "LATE", "x", 1.0, "s3")]
    series, _ = demand.series_of(ledger(spark, sales))
    rows = {(r.store_code, r.product): r for r in series.collect()}
    assert set(rows) == {("s1", p) for p in sold} | {("s2", "NEW"), ("s3", "LATE")}
    for product, quantities in sold.items():
        first = next(i for i, q in enumerate(quantities) if q)
        assert rows["s1", product].totals == quantities[first:][-104:]
        assert rows["s1", product].recent_qty == sum(quantities[-4:]) / 4
    late = rows["s3", "LATE"]  # the store's last week isn't over
    assert (late.totals, late.begun_qty) == ([], 5)
    made = {r.product: r for r in D.weekly_demand(series).join(D.demand_ranges(series), ["store_code", "product"]).collect()}
    assert made["LATE"].predicted_qty == 5 and (made["LATE"].low_qty, made["LATE"].high_qty) == (0, 5)


def test_ranges_hold_later_sales_and_widen_with_the_level(spark):
    rng = random.Random(4)
    sold = {f"P{k}": [max(round(rng.gauss(20, 6)), 1) if k % 2 else rng.choice([0, 0, 0, 1, 4]) for _ in range(80)] + [1] for k in range(60)}
    clean = ledger(spark, [row for p, q in sold.items() for row in weekly_sales(q[:76] + [1], p, last=SUNDAY - dt.timedelta(weeks=4))])
    made = {level: {r.product: r for r in demand.ranges_of(clean, level).collect()} for level in (0.5, 0.8, 0.95)}
    inside = [made[0.8][p].low_qty <= q <= made[0.8][p].high_qty for p, quantities in sold.items() for q in quantities[77:80]]
    assert sum(inside) / len(inside) >= 0.75
    for p in sold:
        widths = [made[level][p].high_qty - made[level][p].low_qty for level in (0.5, 0.8, 0.95)]
        assert widths == sorted(widths)
    with pytest.raises(ValueError, match="level"):
        demand.ranges_of(clean, 1.5)


def test_backtest_beats_the_recent_average(spark, mid_dir):
    rows = demand.weekly_demand_backtest(spark, mid_dir).collect()
    total = sum(r.weekly_totals for r in rows)
    assert sum(r.mae * r.weekly_totals for r in rows) < sum(r.recent_mae * r.weekly_totals for r in rows)
    assert sum(r.held_share * r.weekly_totals for r in rows) >= 0.7 * total


def write_export(path, headers, rows):
    with open(path, "w", newline="") as file:
        csv.writer(file).writerows([headers, *rows])


def test_exports_keep_text_columns_and_order(spark, scratch):
    # Made-up lines with quotes, line breaks and outer spaces.
    odd = ' a "b",\nc '
    write_export(f"{scratch}/one.csv", ["Memo", "Date", "Rep", "Item", "Qty", "Sales Price", "Amount"], [
        [odd, "2024-03-02", " x ", "Rice:RICE5KG", "2", "1.5", "3"], [odd, "2024-03-02", " x ", "Rice:RICE5KG", "2", "1.5", "3"],
        ["early", "1/2/2024", "N/A", "none", "1", "1", "1"], ["Credit note", "2024-03-02", "", "TIGIN", "1", "1", "1"], ["no date", "soon", "", "TIGIN", "1", "1", "1"]])
    write_export(f"{scratch}/two.csv", ["Date", "Item", "Memo", "Qty", "Sales Price", "Amount", "Till"], [["2024-03-03", "TIGIN 1", "t", "4", "1", "4", "7"]])
    clean = exports.import_store_exports(spark, [("north", f"{scratch}/one.csv"), ("south", f"{scratch}/two.csv")], f"{scratch}/out")
    rows = [(r.store_code, r.memo, r.Rep, r.Till, r.product) for r in clean.orderBy("line_id").collect()]
    assert rows == [("north", odd, " x ", None, "RICE5KG")] * 2 + [("north", "early", None, None, "N/A"), ("south", "t", None, "7", "TIGIN")]
    assert clean.select("line_id").distinct().count() == 4
    written = []
    for name in sorted(n for n in os.listdir(f"{scratch}/out/export=0") if n.endswith(".csv")):
        with open(f"{scratch}/out/export=0/{name}", newline="") as file:
            written += list(csv.reader(file))[bool(written):]
    assert written[0] == ["Memo", "Date", "Rep", "Item", "Qty", "Sales Price", "Amount", "PNo"]
    assert [(r[0], r[1], r[7]) for r in written[1:]] == [("early", "2024-01-02 00:00:00", "N/A")] + [(odd, "2024-03-02 00:00:00", "RICE5KG")] * 2
    assert {(r.store_code, r.product, r.total_qty) for r in exports.best_sellers_of(clean).collect()} == {("north", "RICE5KG", 4), ("south", "TIGIN", 4)}
    assert demand.demand_of(clean).where("store_code = 'south'").count() == 4
    assert exports.forecast_of(clean).columns == ["store_code", "forecast_date", "product", "product_name", "predicted_qty"]


def test_export_without_a_required_header(spark, scratch):
    write_export(f"{scratch}/short.csv", ["Date", "Item", "Memo", "Qty", "Amount"], [["2024-03-02", "x", "m", "2", "3"]])
    with pytest.raises(SchemaError, match="Sales Price"):
        exports.import_store_exports(spark, [("north", f"{scratch}/short.csv")])


def test_a_store_without_lines_loses_its_old_ones(spark, scratch):
    def lines(store):
        return ledger(spark, [(SUNDAY, "A1", "m", 1.0, store)])

    both = lines("s/1").union(lines("s2"))
    write_clean_ledger(both, scratch)
    write_clean_ledger(lines("s2"), scratch, stores=both)
    left = spark.read.option("header", True).csv(scratch)
    assert [r.store_code for r in left.collect()] == ["s2"]
    folder, = (n for n in os.listdir(scratch) if n.startswith("store=s%"))
    texts = [open(f"{scratch}/{folder}/{n}").read() for n in os.listdir(f"{scratch}/{folder}") if n.endswith(".csv")]
    assert texts == ["line_id,store_code,sale_ts,product,memo,qty\n"]


def test_only_exports_with_line_breaks_are_read_by_one_task(spark, scratch):
    header = "Date,Item,Memo,Qty,Sales Price,Amount\n"
    plain = [f'2024-01-02,Rice:ABC{i},"rice, ""long"" {i}",1,2,2\r\n' for i in range(400)]
    files = {"plain": plain, "broken": [*plain, '2024-01-02,Rice:ABC1,"rice\nlong",1,2,2\r\n']}
    for name, rows in files.items():
        with open(f"{scratch}/{name}.csv", "w", newline="") as f:
            f.write(header.replace("\n", "\r\n") + "".join(rows))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        plain, broken = (exports.cleaned_export(spark, f"{scratch}/{name}.csv", "s") for name in files)
        assert plain.rdd.getNumPartitions() > 1 and broken.rdd.getNumPartitions() == 1
        assert sorted(r.memo for r in plain.collect()) == sorted(f'rice, "long" {i}' for i in range(400))
        assert broken.count() == 401 and broken.where(F.col("memo") == "rice\nlong").count() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
