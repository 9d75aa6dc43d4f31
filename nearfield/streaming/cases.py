"""A table of current cases, kept from a stream of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearfield.sources.batches import BatchTable

CHANGES_SCHEMA = "change_no BIGINT, batch_at TIMESTAMP, pid BIGINT, status STRING, x DOUBLE, y DOUBLE"
_CASES_SCHEMA = "pid BIGINT, change_no BIGINT, status STRING, x DOUBLE, y DOUBLE"


def merge_changes(cases: DataFrame, changes: DataFrame) -> DataFrame:
    """The last change of each ``pid``.  It replaces earlier ones wholly, so the order of merges
    and repeated merges change nothing; withdrawn cases stay in the table to make that so."""
    last = F.max_by(F.struct("change_no", "status", "x", "y"), "change_no").alias("last")
    every = cases.unionByName(changes.select(*cases.columns))
    return every.groupBy("pid").agg(last).select("pid", "last.*")


def start_current_cases(changes_stream: DataFrame, cases_path: str, checkpoint: str, trigger: dict
                        | None = None) -> StreamingQuery:
    """Merge each batch of changes (``CHANGES_SCHEMA``) into the table of cases."""
    table = BatchTable(changes_stream.sparkSession, cases_path, _CASES_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(merge_changes(table.latest(before=batch_id), batch), batch_id)
        table.drop_replaced()

    writer = changes_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_sources(spark: SparkSession, cases_path: str) -> DataFrame:
    """``pid, x, y`` of the cases that are not withdrawn."""
    cases = BatchTable(spark, cases_path, _CASES_SCHEMA).latest()
    return cases.filter(F.coalesce(F.lower(F.trim("status")), F.lit("")) != "withdrawn").select("pid", "x", "y")
