"""Readers for the point tables: a population (`people`) and sources (`infected`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PEOPLE = "people"
INFECTED = "infected"
PEOPLE_LINES = "people_lines"
INFECTED_LINES = "infected_lines"

# Fixed schemas of the tables, for streams that must not infer them.
PEOPLE_SCHEMA = "pid BIGINT, x DOUBLE, y DOUBLE, seen_at TIMESTAMP, extra STRING"
INFECTED_SCHEMA = "pid BIGINT, x DOUBLE, y DOUBLE, reported_at TIMESTAMP, extra STRING"
LINES_SCHEMA = "line STRING"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def watch_pattern(tables_dir: str, name: str) -> str:
    """A path pattern that a file stream can watch and that matches exactly the
    files of table ``name`` (a file stream needs a folder or a pattern)."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def points(df: DataFrame) -> DataFrame:
    """Just ``pid, x, y``, so a scan reads no other column."""
    return df.select(F.col("pid").cast("bigint").alias("pid"), F.col("x").cast("double").alias("x"),
                     F.col("y").cast("double").alias("y"))


def read_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points(read_table(spark, tables_dir, PEOPLE))


def read_infected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points(read_table(spark, tables_dir, INFECTED))


def read_infected_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sources with their ``position``: files in order of name, rows in order within them.
    Spark itself reads large files first, so its own row numbers would not do."""
    table = read_table(spark, tables_dir, INFECTED)
    return table.select("pid", "x", "y", F.struct("_metadata.file_path", "_metadata.row_index").alias("position"))
