"""Text sinks of the legacy jobs: one line per id, or one ``(id,count)`` line per source.

Each sink writes to the folder ``prefix + suffix`` (``out`` becomes ``out1``) and
fails when that folder already exists.  If the job fails while writing, the folder
it started is removed again, so a failed job leaves nothing behind.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AT_RISK_SUFFIX = "1"
COUNTS_SUFFIX = "2"


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def publish(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Run ``write(path)`` into a staging folder of its own beside ``folder`` and
    rename it to ``folder`` only once everything is written, so the output appears
    whole or not at all.  Fails when ``folder`` already exists; a failed write
    removes only the staging folder it made."""
    if path_exists(spark, folder):
        raise FileExistsError(f"output folder already exists: {folder}")
    staging = f"{folder.rstrip('/')}._staging-{uuid.uuid4().hex}"
    try:
        write(staging)
    except Exception:
        fs, hstaging = _filesystem(spark, staging)
        if fs.exists(hstaging):
            fs.delete(hstaging, True)
        raise
    fs, hstaging = _filesystem(spark, staging)
    _, hfolder = _filesystem(spark, folder)
    if not fs.rename(hstaging, hfolder):
        raise FileExistsError(f"could not move finished output to {folder}; it is kept at {staging}")
    return folder


def write_lines(lines: DataFrame, folder: str) -> str:
    """Write a one-column string DataFrame as text files into a new folder, whole or
    not at all (see :func:`publish`)."""
    return publish(lines.sparkSession, folder, lambda path: lines.write.mode("errorifexists").text(path))


def id_lines(ids: DataFrame, column: str = "pid") -> DataFrame:
    """Ids in decimal, one per line."""
    return ids.select(F.col(column).cast("string").alias("line"))


def count_lines(counts: DataFrame, id_column: str = "source_id", count_column: str = "contacts") -> DataFrame:
    """``(id,count)`` lines, as the legacy job printed its pairs."""
    return counts.select(
        F.concat(F.lit("("), F.col(id_column).cast("string"), F.lit(","), F.col(count_column).cast("string"),
                 F.lit(")")).alias("line"))


def write_ids(ids: DataFrame, prefix: str, column: str = "pid") -> str:
    """Write at-risk ids to ``prefix + '1'``; returns the folder."""
    return write_lines(id_lines(ids, column), prefix + AT_RISK_SUFFIX)


def write_counts(counts: DataFrame, prefix: str, id_column: str = "source_id",
                 count_column: str = "contacts") -> str:
    """Write ``(id,count)`` lines to ``prefix + '2'``; returns the folder."""
    return write_lines(count_lines(counts, id_column, count_column), prefix + COUNTS_SUFFIX)


def read_back(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder).select(F.col("value").alias("line"))
