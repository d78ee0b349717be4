"""Import of the point-of-sale program's own export files, one store each, and what follows from them.

An export has the program's headers (``Date``, ``Item``, ``Memo``, ``Qty``, ``Sales Price``, ``Amount``), perhaps more
columns, no store and no line ids. Its lines go through the same cleaning as the ledger table. The result is an
ordinary table: rank it with :func:`best_sellers_of`, forecast it with :func:`forecast_of` or
:func:`shelfcast.plans.demand.demand_of`.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import clean_rows
from shelfcast.operators.models import TreeSettings
from shelfcast.operators.ranking import best_sellers
from shelfcast.plans.features import inputs_from_ledger
from shelfcast.plans.forecast import FittedForecast, calendar_for
from shelfcast.schema import RAW_LEDGER_NAMES
from shelfcast.sources.files import write_ordered_csv
from shelfcast.sources.ledger import EXPORT_HEADERS, has_broken_lines, read_export_headers, read_ledger_csv

SALES_COLUMNS = ["store_code", "sale_ts", "item", "memo", "qty", "sales_price", "amount", "product"]
CODE_HEADER = "PNo"


def cleaned_export(spark: SparkSession, path: str, store: str) -> DataFrame:
    """The cleaned lines of one store's export: ``line_id`` (in file order), the sales columns and the file's other ones.

    Without ids equal lines are separate sales, so all stay. Quoted line breaks are allowed; only a file
    that has some, or is so malformed that it may, is read by one task.
    """
    clean = clean_rows(read_ledger_csv(spark, path, multi_line=has_broken_lines(spark, path), store=store))
    return clean.select("line_id", *SALES_COLUMNS, *[c for c in clean.columns if c not in {*RAW_LEDGER_NAMES, *SALES_COLUMNS}])


def write_cleaned_export(clean: DataFrame, headers: list[str], path: str) -> None:
    """Writes one store's cleaned lines, oldest first, under the export's own ``headers`` in their order and ``PNo``."""
    ours = {**EXPORT_HEADERS, "Date": "sale_ts"}
    names = {h: ours.get(h, "sale_ts" if h == "date_text" else h) for h in headers if h != CODE_HEADER} | {CODE_HEADER: "product"}
    write_ordered_csv(clean.select("line_id", F.col("sale_ts").alias("_at"), *[F.col(f"`{c}`").alias(h) for h, c in names.items()]),
                      ["_at", "line_id"], list(names), path)


def import_store_exports(spark: SparkSession, exports: Iterable[tuple[str, str]], out_dir: str | None = None) -> DataFrame:
    """The cleaned lines of all ``exports``, pairs of a store's code and its file, with a ``line_id`` for each.

    A column that only some files have is null for the others. With ``out_dir`` each cleaned file is also written,
    in the folder ``export=<n>``, n counting the exports from 0. A file without a required header is an error that names it.
    """
    parts = []
    for n, (store, path) in enumerate(exports):
        part = cleaned_export(spark, path, store)
        if out_dir is not None:
            write_cleaned_export(part, read_export_headers(spark, path), f"{out_dir.rstrip('/')}/export={n}")
        parts.append(part)
    if not parts:
        raise ValueError("no exports given")
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # Each file counts its lines from 0; numbered again after the union, no two lines share an id.
    return every.withColumn("line_id", F.monotonically_increasing_id())


def best_sellers_of(clean: DataFrame, k: int = 10, months: int = 6) -> DataFrame:
    """Per store of any cleaned table, the ``k`` best sellers of its last ``months`` months, with every name each carries."""
    return best_sellers(clean, k, months).select("store_code", "product", "total_qty", "memo")


def forecast_of(clean: DataFrame, start_date: str | None = None, end_date: str | None = None,
                settings: TreeSettings = TreeSettings()) -> DataFrame:
    """The two-stage Monday forecast of any cleaned table, for the range or each store's next four weeks."""
    fitted = FittedForecast(inputs_from_ledger(clean.select("line_id", "store_code", "sale_ts", "product", "memo", "qty")), settings)
    return fitted.forecast(calendar_for(clean.sparkSession, fitted.inputs, start_date, end_date))
