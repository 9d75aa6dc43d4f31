"""Exposure analytics on exact contacts: per person, per source, and their spread.

An exact contact is a (source row, people row) pair, both with finite positions,
closer than the radius.  All functions here use the exact search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearfield.config import RADIUS, SkewPolicy
from nearfield.functions.geometry import finite_position
from nearfield.operators.contacts import with_zero_counts, at_risk, contact_counts
from nearfield.operators.join import exact_search, finite_sources, join_pairs, join_semi, prepare


def exposures_per_person(people: DataFrame, sources: DataFrame, radius: float = RADIUS,
                         skew: SkewPolicy | None = None) -> DataFrame:
    """``pid, exposures, sources, min_dist`` for every person with an exact contact.

    Aggregated in two steps, first per (pid, source id) and then per pid, both with
    map-side partial aggregation, so one very common pid does not land in one task
    unreduced."""
    sides = prepare(people, sources, exact_search(radius), skew=skew)
    pairs = join_pairs(sides, radius)
    per_source = pairs.groupBy("pid", "source_id").agg(
        F.sum(F.col("pw") * F.col("sw")).alias("n"), F.min("dist").alias("d"))
    return per_source.groupBy("pid").agg(
        F.sum("n").cast("bigint").alias("exposures"),
        F.count(F.lit(1)).alias("sources"),
        F.min("d").alias("min_dist"))


def nearest_source(people: DataFrame, sources: DataFrame, radius: float = RADIUS,
                   skew: SkewPolicy | None = None) -> DataFrame:
    """``pid, source_id, dist``: each exposed person's closest source, ties to the
    smaller source id.  A min over (dist, source_id) structs, so it aggregates
    partially on the map side."""
    sides = prepare(people, sources, exact_search(radius), skew=skew)
    pairs = join_pairs(sides, radius)
    best = pairs.groupBy("pid").agg(F.min(F.struct("dist", "source_id")).alias("b"))
    return best.select("pid", F.col("b.source_id").alias("source_id"), F.col("b.dist").alias("dist"))


def top_contact_sources(people: DataFrame, sources: DataFrame, n: int = 20, radius: float = RADIUS,
                        skew: SkewPolicy | None = None) -> DataFrame:
    """``rank, source_id, contacts``: the ``n`` ids with most exact contacts (ties to the
    smaller id).  The limit is taken per partition first, so only ``n`` rows per
    partition meet in the final ranking."""
    counts = contact_counts(people, sources, radius, None, skew)
    top = counts.orderBy(F.col("contacts").desc(), F.col("source_id").asc()).limit(n)
    w = Window.orderBy(F.col("contacts").desc(), F.col("source_id").asc())
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), "source_id", "contacts")


def contact_count_distribution(people: DataFrame, sources: DataFrame, radius: float = RADIUS,
                               skew: SkewPolicy | None = None) -> DataFrame:
    """``contacts, sources``: how many source ids have each exact contact count."""
    counts = contact_counts(people, sources, radius, None, skew)
    return counts.groupBy("contacts").agg(F.count(F.lit(1)).alias("sources"))


def people_without_contact(people: DataFrame, sources: DataFrame, radius: float = RADIUS,
                           skew: SkewPolicy | None = None) -> DataFrame:
    """Distinct people ids none of whose rows is in an exact contact (an anti join)."""
    exposed = at_risk(people, sources, radius, None, skew)
    return people.select("pid").distinct().join(exposed, "pid", "left_anti")


def second_degree_at_risk(people: DataFrame, sources: DataFrame, radius: float = RADIUS,
                          skew: SkewPolicy | None = None) -> DataFrame:
    """People ids that are not at risk but have a row close to an at-risk person's row.

    The at-risk rows become the sources of a second exact join; only their distinct
    positions matter, so they are merged first."""
    sides = prepare(people, sources, exact_search(radius), skew=skew)
    first_rows = join_semi(sides, radius)
    first_ids = first_rows.select("pid").distinct()
    first_positions = first_rows.select(F.lit(0).cast("bigint").alias("pid"), F.col("px").alias("x"),
                                        F.col("py").alias("y")).distinct()
    second = at_risk(people, first_positions, radius, None, skew)
    return second.join(first_ids, "pid", "left_anti")


def approx_at_risk_count(people: DataFrame, sources: DataFrame, radius: float = RADIUS, rsd: float = 0.01,
                         skew: SkewPolicy | None = None) -> DataFrame:
    """``at_risk_estimate``: HyperLogLog++ estimate of the distinct exposed people ids.

    With relative standard deviation ``rsd`` 1%, the 5% bound is five deviations.
    The sketch merges map-side, so no distinct set is ever shuffled."""
    sides = prepare(people, sources, exact_search(radius), skew=skew)
    exposed_rows = join_semi(sides, radius)
    return exposed_rows.agg(F.approx_count_distinct("pid", rsd).cast("double").alias("at_risk_estimate"))


def approx_contact_quantiles(people: DataFrame, sources: DataFrame, radius: float = RADIUS,
                             quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000,
                             skew: SkewPolicy | None = None) -> DataFrame:
    """``q, contacts``: approximate quantiles of exact contacts per source id.

    ``percentile_approx`` keeps a mergeable summary whose rank error is at most
    1/``accuracy`` of the count, and always returns values present in the data."""
    counts = contact_counts(people, sources, radius, None, skew)
    qs = list(quantiles)
    summary = counts.agg(F.percentile_approx("contacts", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("c"))
    return summary.select(F.inline(pairs)).select(F.col("q").cast("double").alias("q"),
                                                    F.col("c").cast("double").alias("contacts"))


def daily_new_at_risk(people: DataFrame, sources: DataFrame, radius: float = RADIUS,
                      skew: SkewPolicy | None = None) -> DataFrame:
    """``day, new_at_risk``: for each reporting day, how many people ids are put at
    risk for the first time that day.

    ``sources`` carries a ``day`` column (the day a source was reported).  A
    person's first day is the earliest day among the sources of its exact
    contacts; people whose contacts all have a null day are counted under a null
    day.  Both steps aggregate on the map side first."""
    sides = prepare(people, sources, exact_search(radius), source_cols=("day",), skew=skew)
    first = join_pairs(sides, radius).groupBy("pid").agg(F.min("day").alias("day"))
    return first.groupBy("day").agg(F.count(F.lit(1)).alias("new_at_risk"))


def recent_contact_counts(people: DataFrame, sources: DataFrame, radius: float = RADIUS, lookback_days: int = 14,
                          skew: SkewPolicy | None = None) -> DataFrame:
    """``source_id, contacts`` for every distinct source id, zeros included: exact
    contacts whose people row was seen within ``lookback_days`` before the source
    row was reported, up to the report itself.

    ``people`` carries ``seen_at`` and ``sources`` ``reported_at``; a contact with
    either time null does not count.  The time test is part of the join's residual
    condition next to the distance."""
    sides = prepare(people, sources, exact_search(radius), people_cols=("seen_at",), source_cols=("reported_at",),
                    skew=skew)
    seen, reported = F.col("seen_at"), F.col("reported_at")
    in_window = (seen <= reported) & (seen >= reported - F.make_dt_interval(F.lit(lookback_days)))
    recent = join_pairs(sides, radius).filter(in_window)
    return with_zero_counts(sources.select(F.col("pid").alias("source_id")), recent, ["source_id"])


def cell_load_exact(people: DataFrame, sources: DataFrame, radius: float = RADIUS) -> DataFrame:
    """``cx, cy, people, source_copies, pairs`` per cell of the exact search at
    ``radius``: people rows keyed to the cell, source copies searching it, and the
    candidate pairs the join must test there.  The heaviest cells are the ones
    that skew the exact join.  Two map-side-merged counts and one outer join on
    the cell; no pair is built."""
    search = exact_search(radius)
    x, y = F.col("x"), F.col("y")
    keys = list(search.keys)
    p = (people.filter(finite_position(x, y))
         .select(*[k.alias(n) for k, n in zip(search.person_keys(x, y), search.keys)])
         .groupBy(*keys).agg(F.count(F.lit(1)).alias("people")))
    c = (search.copies(finite_sources(sources)).groupBy(*keys)
         .agg(F.count(F.lit(1)).alias("source_copies")))
    both = p.join(c, keys, "full_outer").select(
        F.col("k0").alias("cx"), F.col("k1").alias("cy"),
        F.coalesce("people", F.lit(0)).alias("people"), F.coalesce("source_copies", F.lit(0)).alias("source_copies"))
    return both.withColumn("pairs", F.col("people") * F.col("source_copies"))


def nearest_sources_k(people: DataFrame, sources: DataFrame, k: int = 3, radius: float = RADIUS, salts: int = 64,
                      skew: SkewPolicy | None = None) -> DataFrame:
    """``pid, rank, source_id, dist``: for every person in exact contact, its ``k``
    nearest distinct source ids (the distance of an id is its closest row pair;
    ties go to the smaller id).

    A top-k in three steps, none of which gathers a person's whole pair list in
    one task: the closest distance per (person, source id) merges on the map side;
    each person's sources are then spread over ``salts`` groups by a hash of the
    source id and the best ``k`` of each group are kept; the final ranking sees at
    most ``salts * k`` rows per person."""
    sides = prepare(people, sources, exact_search(radius), skew=skew)
    per_source = join_pairs(sides, radius).groupBy("pid", "source_id").agg(F.min("dist").alias("dist"))
    order = [F.col("dist").asc(), F.col("source_id").asc()]
    salted = per_source.withColumn("_salt", F.pmod(F.xxhash64("source_id"), F.lit(salts)))
    first = (salted.withColumn("_r", F.row_number().over(Window.partitionBy("pid", "_salt").orderBy(*order)))
             .filter(F.col("_r") <= k))
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("pid").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select("pid", F.col("rank").cast("bigint").alias("rank"),
                                                     "source_id", "dist")


def contact_counts_by_radius(people: DataFrame, sources: DataFrame, radii: tuple[float, ...] = (2.0, 4.0, 6.0, 10.0),
                             skew: SkewPolicy | None = None) -> DataFrame:
    """``source_id, radius, contacts``: exact contacts of every distinct source id at
    each radius (strictly closer than it), zeros included.

    One exact join at the largest radius serves every radius: each pair adds to
    the counts of the radii it is within, so the people side is shuffled once
    however many radii are asked for."""
    radii = tuple(sorted(float(r) for r in radii))
    sides = prepare(people, sources, exact_search(radii[-1]), people_cols=(), skew=skew)
    pairs = join_pairs(sides, radii[-1])
    weight = (F.col("pw") * F.col("sw")).cast("bigint")
    per_source = pairs.groupBy("source_id").agg(
        *[F.sum(F.when(F.col("dist") < F.lit(r), weight).otherwise(F.lit(0))).alias(f"_c{i}")
          for i, r in enumerate(radii)])
    ids = sources.select(F.col("pid").alias("source_id"), *[F.lit(0).cast("bigint").alias(f"_c{i}")
                                                             for i in range(len(radii))])
    totals = ids.unionByName(per_source).groupBy("source_id").agg(
        *[F.sum(f"_c{i}").cast("bigint").alias(f"_c{i}") for i in range(len(radii))])
    by_radius = F.array(*[F.struct(F.lit(r).alias("radius"), F.col(f"_c{i}").alias("contacts"))
                          for i, r in enumerate(radii)])
    return totals.select("source_id", F.inline(by_radius))
