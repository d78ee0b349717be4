"""Re-exported ledger lines: keep each transaction line's latest exported version.

A transaction line is ``(store_code, txn_num, txn_line)``. The latest ``exported_at`` wins,
ties going to the larger ``line_id``; ``versions`` counts the distinct line ids seen. The
merge is idempotent and order-free: applying any batch again, or batches in any order,
yields the same table, so an older version arriving late changes nothing but ``versions``
(and only if its line id is new).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.codes import product_code
from shelfcast.functions.dates import parse_sale_ts
from shelfcast.operators.cleaning import reject_reason

TXN_KEY = ["store_code", "txn_num", "txn_line"]
VERSION_COLUMNS = ["store_code", "txn_num", "txn_line", "line_id", "export_file", "exported_at",
                   "row_no", "txn_type", "date_text", "customer", "item", "memo", "qty",
                   "sales_price", "amount"]


def version_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows as versions of their transaction lines, each with the ``line_ids`` it stands for."""
    return ledger.select(*VERSION_COLUMNS, F.array("line_id").alias("line_ids"))


def merge_versions(rows: DataFrame, by: list[str]) -> DataFrame:
    """The latest of all versions that share the columns ``by``, with the line ids of all.

    Merging a row again, or rows in another order, changes nothing.
    """
    payload = [c for c in VERSION_COLUMNS if c not in by]
    ids = F.array_sort(F.array_distinct(F.flatten(F.collect_list("line_ids"))))
    return (rows.groupBy(*by).agg(F.max_by(F.struct(*payload), F.struct("exported_at", "line_id")).alias("v"), ids.alias("line_ids"))
            .select(*by, *[F.col(f"v.{c}").alias(c) for c in payload], "line_ids"))


def counted_versions(merged: DataFrame) -> DataFrame:
    """Merged versions with ``versions``, the number of distinct line ids, in place of the ids."""
    return merged.select(*VERSION_COLUMNS, F.size("line_ids").cast("bigint").alias("versions"))


def latest_versions(ledger: DataFrame) -> DataFrame:
    """One row per transaction line: its latest version and the number of distinct line ids."""
    payload = [c for c in VERSION_COLUMNS if c not in TXN_KEY]
    return (ledger.groupBy(*TXN_KEY).agg(F.max_by(F.struct(*payload), F.struct("exported_at", "line_id")).alias("v"),
                                         F.count_distinct("line_id").alias("versions"))
            .select(*TXN_KEY, *[F.col(f"v.{c}").alias(c) for c in payload], "versions"))


def restated_sales(ledger: DataFrame) -> DataFrame:
    """Monthly totals per store and product as first exported, beside those of the latest versions.

    A version counts if the cleaning rules keep it, under its own product and month; versions between the
    first and the latest count nowhere. Lines exported once are both, and repeated rows change nothing.
    """
    order = F.struct("exported_at", "line_id")
    version = F.struct(reject_reason().isNull().alias("kept"), product_code("item").alias("product"),
                       F.to_date(F.date_trunc("month", parse_sale_ts("date_text"))).alias("month_start"), "qty", "amount")
    ends = ledger.groupBy(*TXN_KEY).agg(F.min_by(version, order).alias("first"), F.max_by(version, order).alias("latest"))
    sides = ends.select("store_code", F.explode(F.array(
        F.struct(F.lit("first").alias("side"), F.col("first").alias("v")),
        F.struct(F.lit("latest").alias("side"), F.col("latest").alias("v")))).alias("s")).select("store_code", "s.side", "s.v.*")

    def total(side: str, value: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col(value))), F.lit(0.0))

    return sides.where("kept").groupBy("store_code", "month_start", "product").agg(
        total("first", "qty").alias("first_qty"), total("latest", "qty").alias("latest_qty"),
        F.round(total("first", "amount"), 2).alias("first_amount"), F.round(total("latest", "amount"), 2).alias("latest_amount"))
