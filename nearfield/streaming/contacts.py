"""Structured Streaming versions of the exact contact queries.

New source reports (or new position reports) arrive as files; the other side is a
static table.  Each query keeps its progress in a checkpoint folder and writes its
output through :class:`nearfield.sources.batches.BatchTable`, where a batch that is
replayed after a failure changes nothing.  So after a stop and restart no row is lost
and none is counted twice:

* :func:`start_contact_counts` keeps exact counts per source id with a streaming
  aggregation (state in the checkpoint).  After each micro-batch the output table has
  the current count of every id seen so far; the version before the last is removed.
* :func:`start_at_risk` adds the ids that a micro-batch exposes for the first time.
* :func:`start_exposure_alerts` checks each batch of position reports against the
  sources.
* :func:`start_validated_contact_counts` parses source text lines as they land,
  quarantines bad ones, and counts like :func:`start_contact_counts`.

For counts and the at-risk list the static side is keyed, merged and split for crowded
cells once, then persisted, so micro-batches shuffle only the new rows.  Alerts join
two plain tables instead: there the crowd may be on either side, and adaptive execution
splits such a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearfield.config import HOT_CELLS, RADIUS, SkewPolicy
from nearfield.functions.geometry import distance, finite_position
from nearfield.functions.parsing import bad_line_reason
from nearfield.operators.join import Search, exact_search, finite_sources
from nearfield.session import Scratch, broadcast_if_small
from nearfield.sources.batches import BatchTable
from nearfield.sources.lines import parse_points_lenient


@dataclass
class StaticSide:
    """The static side of a stream-static distance join, keyed and split."""

    people: DataFrame
    plan: DataFrame
    search: Search

    def release(self) -> None:
        """Drop the persisted static side once no query uses it any more."""
        self.people.unpersist()
        self.plan.unpersist()


def prepare_static(people: DataFrame, radius: float = RADIUS, skew: SkewPolicy | None = HOT_CELLS,
                   people_cols: tuple[str, ...] = ("pid",)) -> StaticSide:
    """Key the static points by exact cell, merge identical rows into weights, split
    crowded cells into ``a`` slices, and persist the result for the stream's life."""
    search = exact_search(radius)
    x, y = F.col("x"), F.col("y")
    keyed = people.filter(finite_position(x, y)).select(
        *[k.alias(n) for k, n in zip(search.person_keys(x, y), search.keys)], *people_cols,
        x.alias("px"), y.alias("py"))
    if skew is not None:
        plan = (keyed.groupBy(*search.keys)
                .agg(F.ceil(F.count(F.lit(1)) / F.lit(float(skew.rows_per_task))).cast("int").alias("a"))
                .filter(F.col("a") > 1))
    else:
        plan = keyed.select(*search.keys, F.lit(1).alias("a")).limit(0)
    plan = plan.persist(StorageLevel.MEMORY_AND_DISK)
    # A random slice per row (row ids are not allowed in a plan that a stream joins).
    nonce = F.xxhash64("px", "py", F.rand(7))
    sliced = (keyed.join(broadcast_if_small(plan), list(search.keys), "left")
              .withColumn("si", F.when(F.col("a") > 1, F.pmod(nonce, F.col("a").cast("bigint")).cast("int"))
                          .otherwise(F.lit(0)))
              .drop("a"))
    join_keys = (*search.keys, "si")
    merged = (sliced.repartition(*join_keys)
              .groupBy(*join_keys, *people_cols, "px", "py").agg(F.count(F.lit(1)).alias("pw"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    return StaticSide(merged, plan, search)


def source_copies(points: DataFrame, side: StaticSide, keep: tuple[str, ...] = ()) -> DataFrame:
    """Streamed source rows copied into the cells they search and dealt to every slice
    of a split cell.  Rows without a finite position keep one copy with no key, so a
    left join still reports them."""
    src = points.select(F.col("pid").alias("source_id"), F.col("x").alias("sx"), F.col("y").alias("sy"), *keep)
    finite = src.filter(finite_position(F.col("sx"), F.col("sy")))
    copies = side.search.copies(finite)
    copies = (copies.join(broadcast_if_small(side.plan), list(side.search.keys), "left")
              .withColumn("si", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("a"), F.lit(1)) - 1)))
              .drop("a"))
    unplaced = src.filter(~F.coalesce(finite_position(F.col("sx"), F.col("sy")), F.lit(False)))
    for k in side.search.keys:
        unplaced = unplaced.withColumn(k, F.lit(None).cast("bigint"))
    unplaced = unplaced.withColumn("si", F.lit(0))
    return copies.unionByName(unplaced)


def static_renamed(side: StaticSide) -> DataFrame:
    keys = (*side.search.keys, "si")
    return side.people.select(*[F.col(k).alias(f"p_{k}") for k in keys],
                              *[c for c in side.people.columns if c not in keys])


def join_condition(side: StaticSide, radius: float):
    cond = None
    for k in (*side.search.keys, "si"):
        term = F.col(k) == F.col(f"p_{k}")
        cond = term if cond is None else cond & term
    return cond & (distance(F.col("px"), F.col("py"), F.col("sx"), F.col("sy")) < F.lit(radius))


def stream_source_contacts(sources_stream: DataFrame, side: StaticSide, radius: float = RADIUS) -> DataFrame:
    """Per streamed source row, its copies left-joined to the static people within
    ``radius``: columns ``source_id`` and ``pw`` (null when nothing matched)."""
    copies = source_copies(sources_stream, side)
    return copies.join(static_renamed(side), join_condition(side, radius), "left_outer").select("source_id", "pw")


def _counts_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, "source_id BIGINT, contacts BIGINT")


def _keep_current(table: BatchTable, key: str):
    """Writes, for each batch of updated counts, a new version of the table of all counts."""

    def write(batch: DataFrame, batch_id: int) -> None:
        updated = batch.persist(StorageLevel.MEMORY_AND_DISK)
        unchanged = table.latest(before=batch_id).join(updated, key, "left_anti")
        table.write(unchanged.unionByName(updated), batch_id)
        table.drop_replaced()
        updated.unpersist()

    return write


def current_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The current ``source_id, contacts``, one row per id."""
    return _counts_table(spark, counts_path).latest()


def start_contact_counts(sources_stream: DataFrame, side: StaticSide, counts_path: str, checkpoint: str,
                         radius: float = RADIUS, trigger: dict | None = None) -> StreamingQuery:
    """Keep exact contact counts per source id as source reports stream in."""
    counts = (stream_source_contacts(sources_stream, side, radius)
              .groupBy("source_id").agg(F.coalesce(F.sum("pw"), F.lit(0)).cast("bigint").alias("contacts")))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_keep_current(_counts_table(sources_stream.sparkSession, counts_path), "source_id")))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _ids_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, "pid BIGINT")


def exposed_ids(spark: SparkSession, output_path: str) -> DataFrame:
    """The ``pid`` of everyone put at risk so far, once each."""
    return _ids_table(spark, output_path).read()


def start_at_risk(sources_stream: DataFrame, side: StaticSide, output_path: str, checkpoint: str,
                  radius: float = RADIUS, trigger: dict | None = None) -> StreamingQuery:
    """Add each person id the first time a streamed source puts it at risk.

    Every task first reduces its hits to distinct ids, so an id on very many rows costs no
    more than others; then the ids of earlier batches are taken out."""
    table = _ids_table(sources_stream.sparkSession, output_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        copies = source_copies(batch, side).filter(F.col(side.search.keys[0]).isNotNull())
        exposed = static_renamed(side).join(copies, join_condition(side, radius),
                                            "left_semi").select("pid").distinct()
        table.write(exposed.join(table.read(before=batch_id), "pid", "left_anti"), batch_id)

    writer = sources_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


@dataclass
class StaticSources:
    """Source copies for a stream of position reports: keyed by exact cell, with identical
    positions merged into a weight ``sw``, and written to the shared scratch folder."""

    copies: DataFrame
    search: Search


def prepare_static_sources(sources: DataFrame, radius: float = RADIUS) -> StaticSources:
    search = exact_search(radius)
    copies = (search.copies(finite_sources(sources))
              .groupBy(*search.keys, "sx", "sy").agg(F.count(F.lit(1)).alias("sw")))
    return StaticSources(Scratch(sources.sparkSession, "static-sources").keep(copies), search)


def report_alerts(reports: DataFrame, static: StaticSources, radius: float = RADIUS,
                  keep: tuple[str, ...] = ("seen_at",)) -> DataFrame:
    """``pid, x, y``, the columns ``keep`` and ``contacts`` for every report row within
    ``radius`` of at least one source row; ``contacts`` counts those source rows."""
    search = static.search
    x, y = F.col("x"), F.col("y")
    keyed = reports.filter(finite_position(x, y)).select(
        *[k.alias(n) for k, n in zip(search.person_keys(x, y), search.keys)],
        "pid", x.alias("px"), y.alias("py"), *keep, F.monotonically_increasing_id().alias("_rid"))
    copies = static.copies.select(*[F.col(k).alias(f"c_{k}") for k in search.keys], "sx", "sy", "sw")
    cond = distance(F.col("px"), F.col("py"), F.col("sx"), F.col("sy")) < F.lit(radius)
    for k in search.keys:
        cond = (F.col(k) == F.col(f"c_{k}")) & cond
    hits = (keyed.join(copies, cond, "inner")
            .groupBy("_rid", "pid", "px", "py", *keep).agg(F.sum("sw").cast("bigint").alias("contacts")))
    return hits.select("pid", F.col("px").alias("x"), F.col("py").alias("y"), *keep, "contacts")


def _alerts_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, "pid BIGINT, x DOUBLE, y DOUBLE, seen_at TIMESTAMP, contacts BIGINT")


def exposure_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """All alerts so far."""
    return _alerts_table(spark, output_path).read()


def start_exposure_alerts(reports_stream: DataFrame, static: StaticSources, output_path: str, checkpoint: str,
                          radius: float = RADIUS, trigger: dict | None = None) -> StreamingQuery:
    """Alert on every streamed position report within ``radius`` of a known source:
    ``pid, x, y, seen_at, contacts``, one alert per report row."""
    table = _alerts_table(reports_stream.sparkSession, output_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(report_alerts(batch, static, radius), batch_id)

    writer = (reports_stream.select("pid", "x", "y", "seen_at").writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# Position reports in order of arrival.
REPORTS_SCHEMA = "arrival_no BIGINT, batch_at TIMESTAMP, pid BIGINT, x DOUBLE, y DOUBLE, seen_at TIMESTAMP"
# Reports that arrive later than this after they were made do not count.
MAX_HOURS_LATE = 72


def _hours_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, "window_start TIMESTAMP, alerts BIGINT")


def hourly_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """``window_start, alerts`` for every hour with an alert so far."""
    return _hours_table(spark, output_path).latest()


def start_hourly_alerts(reports_stream: DataFrame, static: StaticSources, output_path: str, checkpoint: str,
                        radius: float = RADIUS, trigger: dict | None = None) -> StreamingQuery:
    """Count the reports near a source by the hour in which they were made.

    ``reports_stream`` (``REPORTS_SCHEMA``) arrives in order of ``batch_at``.  A report counts up
    to 72 hours after it was made.  No report is made after its batch, so the newest report
    less 72 hours is a watermark that no report still to count lies before; hours behind it
    are closed and leave the state.
    """
    x, y = F.col("x"), F.col("y")
    delay = F.unix_micros("batch_at") - F.unix_micros("seen_at")
    reports = (reports_stream.filter(finite_position(x, y) & delay.between(0, MAX_HOURS_LATE * 3_600_000_000))
               .withWatermark("seen_at", f"{MAX_HOURS_LATE} hours")
               .select("seen_at", x.alias("px"), y.alias("py"),
                       *[k.alias(n) for k, n in zip(static.search.person_keys(x, y), static.search.keys)]))
    copies = static.copies.select(*[F.col(k).alias(f"c_{k}") for k in static.search.keys], "sx", "sy")
    near = distance(F.col("px"), F.col("py"), F.col("sx"), F.col("sy")) < F.lit(radius)
    for k in static.search.keys:
        near = (F.col(k) == F.col(f"c_{k}")) & near
    counts = (reports.join(copies, near, "left_semi").groupBy(F.window("seen_at", "1 hour").alias("hour"))
              .agg(F.count(F.lit(1)).alias("alerts")).select(F.col("hour.start").alias("window_start"), "alerts"))
    table = _hours_table(reports_stream.sparkSession, output_path)
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_keep_current(table, "window_start")))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_validated_contact_counts(lines_stream: DataFrame, side: StaticSide, counts_path: str,
                                   quarantine_path: str, checkpoint: str, input_name: str = "infected_lines",
                                   radius: float = RADIUS,
                                   trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Count exact contacts of source text lines as they land, and append their bad
    lines (``input, line, reason``) to a quarantine table.  Two queries, each with
    its own checkpoint under ``checkpoint``."""
    good = parse_points_lenient(lines_stream)
    counts = (stream_source_contacts(good, side, radius)
              .groupBy("source_id").agg(F.coalesce(F.sum("pw"), F.lit(0)).cast("bigint").alias("contacts")))
    t = trigger or {"availableNow": True}
    q_counts = (counts.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/counts")
                .foreachBatch(_keep_current(_counts_table(lines_stream.sparkSession, counts_path), "source_id"))
                .trigger(**t).start())
    bad = lines_stream.select(F.lit(input_name).alias("input"), "line",
                              bad_line_reason(F.col("line")).alias("reason")).filter(F.col("reason").isNotNull())
    q_bad = (bad.writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", f"{checkpoint}/quarantine").option("path", quarantine_path)
             .trigger(**t).start())
    return q_counts, q_bad
