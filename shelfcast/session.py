"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall-clock arithmetic on zone-less timestamps, ANSI
# semantics (hence the try_ forms in the expressions), and adaptive query execution so
# shuffle partition counts and skewed joins are re-planned from runtime statistics.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "shelfcast",
                  shuffle_partitions: int = 8, driver_memory: str = "12g",
                  extra: dict | None = None) -> SparkSession:
    """A session for command-line runs and tests; on a cluster pass the cluster's master."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.driver.memory", driver_memory)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registering a private one only when unset.

    On a cluster the folder comes from ``spark.checkpoint.dir`` (or ``setCheckpointDir``);
    a temporary local folder is created only for local runs and tests that set none.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root and not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="shelfcast-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The shared folder is the one the session names in ``spark.checkpoint.dir`` (or set with
    ``setCheckpointDir``). Only when neither is set, as in a local run or a test, is a private
    temporary folder created and registered as the checkpoint folder.
    """
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stage_by_store(df, name: str, by: str = "store_code"):
    """Writes ``df`` as Parquet partitioned by ``by`` under the shared checkpoint folder, and reads it back.

    This cuts the lineage like a checkpoint, and per-store reads of the result (one per
    store model) prune to their own partition instead of scanning every store's rows.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.partitionBy(by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
