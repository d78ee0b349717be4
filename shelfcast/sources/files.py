"""Sinks and the forecast reader.

CSV is written with quoting that survives a round trip: embedded quotes are doubled, leading
and trailing white space is kept (Spark trims it by default when writing), a null is an
empty field and an empty string a quoted empty field.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.schema import FORECAST_SCHEMA

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "mode": "FAILFAST",
}


class ForecastFileMissing(FileNotFoundError):
    """The forecast to read back was never written, or was removed."""


def _write_schema(spark: SparkSession, df: DataFrame, path: str) -> None:
    """A one-line schema file beside the data, so empty outputs still state their columns."""
    doc = json.dumps(json.loads(df.schema.json()))
    spark.createDataFrame([(doc,)], "schema string").coalesce(1).write.mode("overwrite").text(
        f"{path.rstrip('/')}/_schema")


def _times_as_text(df: DataFrame) -> DataFrame:
    """As text, times keep their fractions of a second and whole seconds stay short."""
    return df.withColumns({c: F.col(c).cast("string") for c, kind in df.dtypes if kind.startswith("timestamp")})


def write_clean_ledger(clean: DataFrame, path: str, partitions: int | None = None, stores: DataFrame | None = None) -> None:
    """One headed CSV folder per store under ``path/store=<code>/``, rows by (sale_ts, line_id).

    Only the stores present in ``clean`` or ``stores`` are replaced (dynamic partition overwrite); one without lines
    gets a file with headers alone. Part files in name order hold the rows in order, since the data is
    range-partitioned by (store, sale_ts, line_id) before the write.
    """
    spark = clean.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = _times_as_text(clean.withColumn("store", F.col("store_code"))
                         .repartitionByRange(n, "store", "sale_ts", "line_id")
                         .sortWithinPartitions("store", "sale_ts", "line_id"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**CSV_WRITE_OPTIONS).partitionBy("store").csv(path))
    if stores is not None:
        escape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
        empty = spark.createDataFrame([], out.drop("store").schema)
        emptied = stores.select("store_code").distinct().join(clean.select("store_code"), "store_code", "left_anti")
        for row in emptied.where("store_code != ''").toLocalIterator():
            empty.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(f"{path.rstrip('/')}/store={escape(row.store_code)}")


def write_ordered_csv(df: DataFrame, order: list[str], columns: list[str], path: str) -> None:
    """Headed CSV of ``columns`` with the rows by ``order``: part files in name order hold them in order."""
    ranged = df.repartitionByRange(*[F.col(c) for c in order]).sortWithinPartitions(*order)
    kept = ranged.select(*[F.col("`" + c.replace("`", "``") + "`") for c in columns])
    _times_as_text(kept).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def write_rejects(rejects: DataFrame, path: str) -> None:
    """The quarantine table: rejected lines as Parquet, one folder per store."""
    (rejects.withColumn("store", F.col("store_code")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("store").parquet(path))


def write_forecast(forecast: DataFrame, csv_path: str | None, json_path: str | None = None) -> str:
    """Headed CSV at ``csv_path`` and JSON records with ISO dates at a distinct ``json_path``.

    Returns the JSON path used; when none is given it is ``csv_path`` with ``.json`` in
    place of a trailing ``.csv`` (or appended), never the CSV path itself. Without a CSV path only
    the JSON records are written.
    """
    spark = forecast.sparkSession
    if json_path is None:
        json_path = (csv_path[:-4] if csv_path.endswith(".csv") else csv_path) + ".json"
    if csv_path and json_path.rstrip("/") == csv_path.rstrip("/"):
        raise ValueError("forecast JSON and CSV paths must differ")
    rows = forecast.orderBy(*[c for c in ("store_code", "forecast_date") if c in forecast.columns])
    if csv_path:
        rows.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(csv_path)
        _write_schema(spark, forecast, csv_path)
    (rows.write.mode("overwrite").option("dateFormat", "yyyy-MM-dd")
     .option("ignoreNullFields", "false").json(json_path))
    _write_schema(spark, forecast, json_path)
    return json_path


def read_forecast(spark: SparkSession, path: str, schema=FORECAST_SCHEMA,
                  multi_line: bool = True) -> DataFrame:
    """A saved forecast CSV with its declared types; a missing path raises ForecastFileMissing."""
    try:
        # With no null token set, an unquoted empty field reads as null and a quoted empty
        # field as the empty string, which is how the writer tells them apart.
        df = (spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("nullValue", None)
              .option("multiLine", multi_line).csv(path))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            raise ForecastFileMissing(f"no forecast file at {path}") from err
        raise
    return df
