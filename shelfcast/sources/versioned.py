"""A table folder whose readers always see one whole version, whatever happens to a writer.

Data files are never changed. A version is a small list of the folders that make up the table; it is written last
and takes its place by a rename, so a write that dies before leaves the version before it in force. Rows are
dealt to buckets by a hash of their key, and an upsert rewrites only the buckets that its rows fall in.

Folders of earlier versions stay, for readers still at work and for going back. One writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.sizing import LINES_PER_TASK, tasks_for

BUCKET = "_bucket"
PIECE = "_piece"
# Rows of a bucket that are merged and written together, about.
PIECE_ROWS = LINES_PER_TASK // 4
WHOLE = "whole"


class VersionedTable:
    """A table under ``path``; ``buckets`` counts for a table's first upsert and holds from then on.

    A large bucket is merged in pieces, by as many tasks as its rows need.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 32) -> None:
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop.Path(f"{self.path}/versions/{name}")

    def versions(self) -> list[int]:
        """All versions, oldest first."""
        folder = self._hadoop.Path(f"{self.path}/versions")
        if not self._files.exists(folder):
            return []
        names = [status.getPath().getName() for status in self._files.listStatus(folder)]
        return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))

    def _parts(self, version: int | None = None) -> dict[str, str]:
        """The folder of each bucket in a version, by default the newest."""
        known = self.versions()
        if not known:
            return {}
        name = f"{self.path}/versions/{known[-1] if version is None else version:010d}.json"
        return json.loads(self.spark.read.text(name, wholetext=True).first().value)

    def _commit(self, parts: dict[str, str]) -> None:
        known = self.versions()
        draft, final = self._at(f"{uuid.uuid4().hex}.draft"), self._at(f"{known[-1] + 1 if known else 1:010d}.json")
        out = self._files.create(draft, False)
        out.write(json.dumps(parts).encode())
        out.close()
        if self._files.exists(final) or not self._files.rename(draft, final):
            raise RuntimeError(f"{self.path}: another writer has made version {final.getName()}")

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table as of a version, by default the newest; None if it has none yet."""
        parts = self._parts(version)
        return self.spark.read.parquet(*[f"{self.path}/{p}" for n, p in parts.items() if n != "buckets"]) if parts else None

    def replace(self, rows: DataFrame) -> None:
        """Makes ``rows`` the whole table."""
        folder = f"data/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}")
        self._commit({WHOLE: folder})

    def upsert(self, rows: DataFrame, key: list[str], merge: Callable[[DataFrame, list[str]], DataFrame]) -> None:
        """Merges ``rows`` into the buckets that their keys fall in.

        ``merge`` gets old and new rows together and the columns to group by; it returns one row for each key, with
        all columns of ``rows``. If it doesn't matter to it whether it meets a row once or twice, a batch can be repeated.
        """
        parts = self._parts()
        if WHOLE in parts:
            raise ValueError(f"{self.path} was written as a whole and has no buckets")
        count = int(parts.get("buckets", self.buckets))
        bucket: Column = F.pmod(F.xxhash64(*key), F.lit(count)).cast("int")
        placed = rows.withColumn(BUCKET, bucket).persist()
        try:
            touched = [str(r[0]) for r in placed.select(BUCKET).distinct().collect()]
            if not touched:
                return
            met = placed
            if old := [f"{self.path}/{parts[n]}" for n in touched if n in parts]:
                met = met.unionByName(self.spark.read.parquet(*old).withColumn(BUCKET, bucket))
            size = met.count()
            pieces = 1 + size // (len(touched) * PIECE_ROWS)
            dealt = met.withColumn(PIECE, F.pmod(F.hash(*key), F.lit(pieces))).repartition(tasks_for(self.spark, size), BUCKET, PIECE)
            folder = f"data/{uuid.uuid4().hex}"
            merge(dealt, [BUCKET, PIECE, *key]).drop(PIECE).write.partitionBy(BUCKET).parquet(f"{self.path}/{folder}")
        finally:
            placed.unpersist()
        self._commit({**parts, "buckets": str(count), **{n: f"{folder}/{BUCKET}={n}" for n in touched}})
