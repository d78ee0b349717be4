"""Saved models over changed catalogues, point-of-sale exports, and early errors."""

import os

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_sale_ts
from shelfcast.operators.features import encode_products
from shelfcast.plans import cleaning
from shelfcast.sources.files import write_forecast


@pytest.mark.parametrize("text", ["2024-10-07", "2024-10-07 08:09:10", "10/7/2024"])
def test_dates_end_where_the_text_ends(spark, text):
    rows = spark.createDataFrame([(text,), *[(text + end,) for end in ("\n", "\r\n", " ", " ")]], "t string")
    assert [r.d is None for r in rows.select(parse_sale_ts("t").alias("d")).collect()] == [False, True, True, True, True]


def feature_rows(spark, products):
    rows = [(s, p, s * 100 + i, float(i % 4), int(i % 2)) for s in (1, 2) for i, p in enumerate(products * 12)]
    made = spark.createDataFrame(rows, "s int, product string, line_id bigint, qty double, label int")
    base = made.select(
        "line_id", F.concat(F.lit("s"), "s").alias("store_code"), "product",
        F.lit("2024-01-01").cast("timestamp_ntz").alias("sale_ts"), F.lit(3).alias("week"), F.lit(1).alias("month"),
        F.lit(2).alias("days_since_last_sale"), F.col("qty").alias("qty_avg_4"), F.col("qty").alias("qty_sum_4"), "label", "qty")
    index = encode_products(base.select("store_code", "product").distinct())
    return base.join(index, ["store_code", "product"]), index


def test_point_of_sale_export_keeps_equal_sales_and_extra_columns(spark, scratch):
    path = os.path.join(scratch, "north.csv")
    with open(path, "w") as out:  # made-up sales
        out.write("Date,Num,Item,Memo,Qty,Sales Price,Amount\n" + "10/7/2024,17,Rice:RICE20KG,Rice,2,3.5,7\n" * 2)
    rows = cleaning.clean_ledger_files(spark, path, store="north").collect()
    assert [(r.store_code, r.qty, r.Num) for r in rows] == [("north", 2.0, "17")] * 2
    with open(path, "w") as out:
        out.write("Date,Item,Memo,Qty,Amount\n")
    with pytest.raises(ValueError, match="sales_price"):
        cleaning.clean_ledger_files(spark, path, store="north")


def test_json_path_alone_is_written(spark, scratch):
    rows = spark.createDataFrame([("s1", "A")], "store_code string, product string")
    write_forecast(rows, None, os.path.join(scratch, "only.json"))
    assert spark.read.json(os.path.join(scratch, "only.json")).count() == 1
