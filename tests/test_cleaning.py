import datetime as dt

import pytest

from shelfcast.operators import cleaning as C
from shelfcast.operators import sizing
from shelfcast.schema import SchemaError
from tests.helpers import raw_frame, raw_row


def fixture_rows():
    # Made-up export rows covering each cleaning rule.
    return [
        raw_row(1, "2024-10-07", "Rice:BAS10LB (bag)", "Basmati 10lb", 4, 12.5, 50),
        raw_row(2, "2024-09-30", "Tea:TICHA", "Chai", 2, 3, 6),
        raw_row(3, "2024-10-01", "Oil:OIL5L", "Oil", None, 9, 9),
        raw_row(4, "2024-10-01", "Oil:OIL5L", "Oil", 1, float("nan"), 9),
        raw_row(5, "2024-10-01", "Oil:OIL5L", "Oil", 1, 9, None),
        raw_row(6, "2024-10-02", "Oil:OIL5L", "Store CREDIT", -1, 9, -9),
        raw_row(7, "2024-10-03", "Oil:OIL5L", "Accredited organic", 1, 9, 9),
        raw_row(8, "2024-02-30", "Oil:OIL5L", "Oil", 1, 9, 9),
        raw_row(9, "2024-10-04", "Oil:OIL5L", None, -2, 9, -18),
        raw_row(10, "2024-10-05", None, "Delivery", 1, 5, 5),
        raw_row(11, "2024-10-06", "Pans:PAN12", '12" pan, steel', 1, 20, 20),
        raw_row(11, "2024-10-06", "Pans:PAN12", '12" pan, steel', 1, 20, 20),
        raw_row(12, None, "Pans:PAN12", "pan", 0, 20, 0),
    ]


def test_clean_fixture(spark):
    clean = C.clean_lines(raw_frame(spark, fixture_rows())).orderBy("sale_ts", "line_id")
    got = [(r.line_id, r.product) for r in clean.collect()]
    assert got == [(2, "TICHA"), (9, "OIL5L"), (10, "N/A"), (11, "PAN12"), (1, "BAS10LB")]
    row = clean.where("line_id = 11").first()
    assert row.sale_ts == dt.datetime(2024, 10, 6) and row.memo == '12" pan, steel'


def test_rejects_and_clean_partition_the_lines(spark):
    raw = raw_frame(spark, fixture_rows())
    rejects = {r.line_id: r.reason for r in C.rejected_lines(raw).collect()}
    assert rejects == {3: "incomplete", 4: "incomplete", 5: "incomplete", 6: "credit",
                       7: "credit", 8: "bad_date", 12: "bad_date"}
    kept = {r.line_id for r in C.clean_lines(raw).collect()}
    assert kept.isdisjoint(rejects)
    assert kept | set(rejects) == {r.line_id for r in raw.select("line_id").distinct().collect()}


def test_cleaning_is_order_and_partition_free(spark):
    raw = raw_frame(spark, fixture_rows())
    a = sorted(tuple(r) for r in C.clean_lines(raw).collect())
    b = sorted(tuple(r) for r in C.clean_lines(raw.repartition(7).orderBy("memo")).collect())
    assert a == b


def test_count_copies(spark):
    got = {r.line_id: r.copies for r in C.count_copies(raw_frame(spark, fixture_rows())).collect()}
    assert got[11] == 2 and got[1] == 1 and len(got) == 12


def test_missing_column_is_reported(spark):
    raw = raw_frame(spark, fixture_rows()).drop("memo")
    with pytest.raises(SchemaError, match="memo"):
        C.clean_lines(raw)


def test_large_ledgers_are_cleaned_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sizing, "LINES_PER_TASK", 10)
    raw = raw_frame(spark, [raw_row(i % 90, "2024-01-05", "Rice:ABC1", "rice") for i in range(100)])
    clean = C.clean_lines(raw, ["line_id", "memo"], size=100)
    assert clean.rdd.getNumPartitions() == 10
    assert sorted(r.line_id for r in clean.collect()) == list(range(90))
