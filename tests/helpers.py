"""Small builders for ledger rows used across tests."""

from __future__ import annotations

import datetime as dt

from shelfcast.schema import RAW_LEDGER_SCHEMA


def raw_row(line_id, date_text, item, memo, qty=1.0, price=1.0, amount=1.0, store="s1",
            export_file="f1.csv", exported_at=None, row_no=None, txn_num=None, txn_line=1):
    exported_at = exported_at or dt.datetime(2024, 11, 1)
    num = [None if v is None else float(v) for v in (qty, price, amount)]
    return (line_id, store, export_file, exported_at, row_no or int(line_id), "Invoice",
            txn_num or str(line_id), txn_line, date_text, None, item, memo, *num)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_LEDGER_SCHEMA)


def clean_frame(spark, rows):
    """rows: (line_id, sale_ts, product, memo, qty[, store])."""
    data = [(r[0], r[5] if len(r) > 5 else "s1", r[1], r[2], r[3], None if r[4] is None else float(r[4]))
            for r in rows]
    return spark.createDataFrame(
        data, "line_id bigint, store_code string, sale_ts timestamp_ntz, product string, memo string, qty double")
