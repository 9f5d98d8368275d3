"""Session helpers: a tuned SparkSession builder and the shared work folder.

Jobs that must store intermediate tables (reruns, streaming checkpoints, lineage cuts)
write below the folder the cluster names in ``spark.checkpoint.dir``. The setting is read
from the session; only a local-mode session without it gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Streams keep an entry for every id they have seen: on disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "liquida",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the settlement jobs (AQE on, UTC, dynamic overwrite)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for stored tables and checkpoints, taken from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="liquida-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, unique so reruns never collide."""
    return f"{work_dir(spark)}/liquida/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and return it read back.

    Used where a result is read by several later steps that must all see the same rows
    (for example ids computed from partition positions) and to drop a long lineage. Unlike
    an eager ``checkpoint()``, which computes its input once to count it and again to save
    it, the write computes it once; the stored copy survives the loss of any executor."""
    spark = df.sparkSession
    path = run_dir(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)
