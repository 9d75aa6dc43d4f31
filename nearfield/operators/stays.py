"""Stays of people at places: who was at the same place at the same time.

Two stays overlap if the one that begins later begins before the other ends.  So the earlier
stay is put into the stretches of time that it covers, the later one into the stretch in which
it begins, and each pair meets once.  Stretches come in several lengths, and a stay uses the
shortest that is no shorter than itself: it covers two at most, whether it lasts minutes or
weeks, and short visits to a busy place are not compared with a whole day's visitors.

Days are kept as bits of 64-day words, merged on the map side; no list of days is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfield.config import RADIUS
from nearfield.functions.days import MICROS_PER_DAY
from nearfield.functions.geometry import distance, finite_position
from nearfield.operators.spacetime import SPACE, place, reach

# Lengths of the stretches, in hours; stays above the last cover several of it.
_STRETCHES = [2 * 16 ** k * 3_600_000_000 for k in range(4)]
HOUSEHOLD_DAYS = 3


def valid_stays(stays: DataFrame) -> DataFrame:
    """``pid, x, y, since, until`` (microseconds) of the stays that count, each once with its
    ``times``: those with a finite position that begin before they end."""
    return (stays.filter(finite_position(F.col("x"), F.col("y")) & (F.col("arrived_at") < F.col("left_at")))
            .groupBy("pid", "x", "y", F.unix_micros("arrived_at").alias("since"), F.unix_micros("left_at").alias("until"))
            .agg(F.count(F.lit(1)).alias("times")))


def overlaps(stays: DataFrame, radius: float = RADIUS, wanted: Column | None = None) -> DataFrame:
    """Pairs of stays (as :func:`valid_stays` gives them) of different people that overlap, once each.

    The columns of the stay that begins first have the prefix ``a_``, those of the other ``b_``.
    ``wanted`` is a further condition on both.
    """
    length, since = F.col("a_until") - F.col("a_since"), F.col("a_since")
    level = F.lit(len(_STRETCHES) - 1)
    for k in reversed(range(len(_STRETCHES) - 1)):
        level = F.when(length <= _STRETCHES[k], k).otherwise(level)
    size = F.element_at(F.array(*map(F.lit, _STRETCHES)), F.col("level") + 1)
    named = lambda side: stays.select(*[F.col(c).alias(f"{side}_{c}") for c in stays.columns])
    first = (reach(named("a"), radius, "a_x", "a_y").withColumn("level", level)
             .withColumn("stretch", F.explode(F.sequence(F.floor(since / size), F.floor((F.col("a_until") - 1) / size)))))
    second = (place(named("b"), radius, "b_x", "b_y")
              .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(len(_STRETCHES) - 1))))
              .withColumn("stretch", F.floor(F.col("b_since") / size)))
    keys = [*SPACE, "level", "stretch"]
    later = (F.col("b_since") > F.col("a_since")) | ((F.col("b_since") == F.col("a_since")) & (F.col("b_pid") > F.col("a_pid")))
    meet = (later & (F.col("b_since") < F.col("a_until")) & (F.col("a_pid") != F.col("b_pid"))
            & (distance(F.col("a_x"), F.col("a_y"), F.col("b_x"), F.col("b_y")) < radius))
    if wanted is not None:
        meet = meet & wanted
    second = second.select("*", *[F.col(k).alias(f"b_{k}") for k in keys]).drop(*keys)
    for key in keys:
        meet = meet & (F.col(key) == F.col(f"b_{key}"))
    return first.join(second, meet).select(*named("a").columns, *named("b").columns)


def shared_stays(stays: DataFrame, sources: DataFrame, radius: float = RADIUS) -> DataFrame:
    """``source_id, pid, started_at, ended_at``: who shared a place with a source, and from when to when.

    One row per pair of overlapping stays, repeated stays included; two sources that meet give
    one row in each direction.
    """
    ids = sources.select("pid").distinct().withColumn("found", F.lit(True))
    marked = valid_stays(stays).join(ids, "pid", "left").withColumn("source", F.coalesce("found", F.lit(False))).drop("found")
    pairs = overlaps(marked, radius, F.col("a_source") | F.col("b_source"))
    way = lambda one, other: F.when(F.col(f"{one}_source"), F.struct(F.col(f"{one}_pid").alias("source_id"),
                                                                     F.col(f"{other}_pid").alias("pid")))
    rows = pairs.withColumn("way", F.explode(F.array(way("a", "b"), way("b", "a")))).filter("way IS NOT NULL")
    return (rows.withColumn("time", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("a_times") * F.col("b_times"))))
            .select("way.source_id", "way.pid", F.timestamp_micros("b_since").alias("started_at"),
                    F.timestamp_micros(F.least("a_until", "b_until")).alias("ended_at")))


def _days(rows: DataFrame, since: Column, until: Column) -> DataFrame:
    """``rows`` with the UTC days from ``since`` to ``until`` as ``days``, bits of the 64-day words
    ``word``; one row per word."""
    first, last = F.floor(since / MICROS_PER_DAY), F.floor(until / MICROS_PER_DAY)
    rows = rows.withColumn("first", first).withColumn("last", last).withColumn(
        "word", F.explode(F.sequence(F.floor(F.col("first") / 64), F.floor(F.col("last") / 64))))
    low = F.greatest(F.col("first") - F.col("word") * 64, F.lit(0)).cast("int")
    high = F.least(F.col("last") - F.col("word") * 64, F.lit(63)).cast("int")
    # All bits from `low` on, without those above `high`.
    bits = F.call_function("shiftleft", F.lit(-1).cast("bigint"), low).bitwiseAND(
        F.call_function("shiftrightunsigned", F.lit(-1).cast("bigint"), F.lit(63) - high))
    return rows.withColumn("days", bits).drop("first", "last")


def household_contacts(stays: DataFrame, radius: float = RADIUS, least_days: int = HOUSEHOLD_DAYS) -> DataFrame:
    """``pid_a, pid_b, days_met, days_both, household`` for every pair of people who were at the
    same place at the same time.

    ``days_met`` counts the UTC days on which they were together, ``days_both`` those on which
    both have stays.  A pair is a household if they met on at least ``least_days`` days and on
    more than half of those that both have.
    """
    valid = valid_stays(stays).drop("times")
    pairs = overlaps(valid, radius).select(F.least("a_pid", "b_pid").alias("pid_a"), F.greatest("a_pid", "b_pid").alias("pid_b"),
                                           F.col("b_since").alias("since"), F.least("a_until", "b_until").alias("until"))
    met = (_days(pairs, F.col("since"), F.col("until")).groupBy("pid_a", "pid_b", "word").agg(F.bit_or("days").alias("days"))
           .groupBy("pid_a", "pid_b").agg(F.sum(F.bit_count("days")).alias("days_met")))
    covered = (_days(valid, F.col("since"), F.col("until")).groupBy("pid", "word").agg(F.bit_or("days").alias("days"))
               .groupBy("pid").agg(F.map_from_entries(F.collect_list(F.struct("word", "days"))).alias("days")))
    side = lambda name: covered.select(F.col("pid").alias(f"pid_{name}"), F.col("days").alias(f"days_{name}"))
    other = lambda word: F.coalesce(F.element_at("days_b", word), F.lit(0).cast("bigint"))
    both = F.aggregate(F.map_entries("days_a"), F.lit(0).cast("bigint"),
                       lambda total, e: total + F.bit_count(e["value"].bitwiseAND(other(e["key"]))))
    return (met.join(side("a"), "pid_a").join(side("b"), "pid_b").withColumn("days_both", both)
            .select("pid_a", "pid_b", "days_met", "days_both",
                    ((F.col("days_met") >= least_days) & (F.col("days_met") * 2 > F.col("days_both"))).alias("household")))


def household_attack_rates(stays: DataFrame, sources: DataFrame, radius: float = RADIUS, days: int = 14) -> DataFrame:
    """``kind, contacts, secondary_cases, attack_rate`` for household and for chance contacts.

    A contact is an ordered pair of a source and someone who met it.  It became a secondary case
    if its first report came after the source's first one, by at most ``days`` days.
    """
    first = sources.groupBy("pid").agg(F.min(F.unix_micros("reported_at")).alias("first"))
    pairs = household_contacts(stays, radius)
    side = lambda name: first.select(F.col("pid").alias(f"pid_{name}"), F.col("first").alias(f"first_{name}"),
                                     F.lit(True).alias(f"source_{name}"))
    told = pairs.join(side("a"), "pid_a", "left").join(side("b"), "pid_b", "left")

    def case(one: str, other: str) -> Column:
        later = F.col(f"first_{other}") - F.col(f"first_{one}")
        return F.coalesce((later > 0) & (later <= days * MICROS_PER_DAY), F.lit(False)).cast("bigint")

    counted = lambda name: F.coalesce(f"source_{name}", F.lit(False)).cast("bigint")
    rows = told.select(F.when(F.col("household"), "household").otherwise("chance").alias("kind"),
                       (counted("a") + counted("b")).alias("contacts"), (case("a", "b") + case("b", "a")).alias("cases"))
    zeros = stays.sparkSession.createDataFrame([("household", 0, 0), ("chance", 0, 0)], rows.schema)
    sums = rows.unionByName(zeros).groupBy("kind").agg(F.sum("contacts").alias("contacts"), F.sum("cases").alias("secondary_cases"))
    return sums.withColumn("attack_rate", F.when(F.col("contacts") > 0, F.col("secondary_cases") / F.col("contacts")))
