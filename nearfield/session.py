"""Session settings and the shared scratch folder used for checkpoints and job output."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are tuned for: adaptive execution with partition coalescing
# and skew-join splitting, UTC timestamps, no web UI, and disk-backed streaming
# state.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join partition even when that costs one more shuffle after the
    # join (as for the per-cell at-risk list, which otherwise reuses the join's
    # partitioning): one task holding a crowded cell costs more than the shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # HotSpot does not compile methods above 8000 bytes of bytecode; a larger
    # whole-stage method (long column expressions pushed into a join's stream
    # side) would run interpreted, several times slower. At this limit Spark
    # generates code per operator instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state (counts per source id, ids already reported) grows with the
    # distinct keys; RocksDB keeps it on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "nearfield") -> SparkSession:
    """A local session for trying the library on one machine."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.driver.memory", os.environ.get("NEARFIELD_DRIVER_MEMORY", "8g"))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only when the session names none and runs locally, as in tests, a new local
    folder is made and set as the context's checkpoint folder; on a cluster a
    missing setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        # Executors on other machines could not read a folder local to this one.
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage that every executor shares")
    # spark.checkpoint.dir is fixed when the session starts, so only the
    # context's checkpoint folder is set here.
    made = tempfile.mkdtemp(prefix="nearfield-checkpoints-")
    spark.sparkContext.setCheckpointDir(made)
    return spark.sparkContext.getCheckpointDir() or made


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex}"


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that this library made earlier in the same run (a staging
    or scratch folder); never call it on a path that came from a caller."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


@contextmanager
def staging_folder(spark: SparkSession, label: str):
    """A new folder under the shared checkpoint folder, removed when the block ends."""
    path = scratch_path(spark, label)
    try:
        yield path
    finally:
        remove_own(spark, path)


# Up to this many rows of a few numbers each, a table is sent to every executor.
BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``rows`` rows; otherwise as it is,
    to be joined by a shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


class Scratch:
    """Intermediate tables of one job, written to the shared checkpoint folder.

    A written table cuts the lineage: a lost executor repeats only the work since then.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.root = scratch_path(spark, label)
        self._written: set[str] = set()

    def write(self, df: DataFrame) -> tuple[DataFrame, str]:
        """``df`` written and read again, with the path it was written to."""
        path = f"{self.root}/{len(self._written)}"
        self._written.add(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` written and read again, for a table that the job's result still reads."""
        return self.write(df)[0]

    def remove(self, path: str) -> None:
        """Remove a table that this object wrote."""
        if path in self._written:
            remove_own(self.spark, path)
