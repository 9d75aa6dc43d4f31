"""Plan shape: no nested-loop or cartesian joins, no Python in the plan, and scans
that read only the columns the job needs."""

import os

import pytest

from nearfield.config import LEGACY_GRID
from nearfield.operators import adaptive, contacts, exposure, grid
from nearfield.sources.tables import read_infected, read_people

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")

OPERATORS = {
    "distance_join_grid": lambda p, s: contacts.distance_join(p, s, grid=LEGACY_GRID),
    "distance_join_exact": lambda p, s: contacts.distance_join(p, s, grid=None),
    "at_risk_per_cell": lambda p, s: contacts.at_risk_per_cell(p, s, LEGACY_GRID),
    "at_risk_exact": lambda p, s: contacts.at_risk(p, s, grid=None),
    "contact_counts": lambda p, s: contacts.contact_counts(p, s, grid=LEGACY_GRID),
    "contact_counts_exact": lambda p, s: contacts.contact_counts(p, s, grid=None),
    "occupied_contact_counts": lambda p, s: contacts.occupied_contact_counts(p, s, LEGACY_GRID),
    "cell_contact_counts": lambda p, s: contacts.cell_contact_counts(p, s, LEGACY_GRID),
    "exposures_per_person": exposure.exposures_per_person,
    "nearest_source": exposure.nearest_source,
    "shared_cells": lambda p, s: grid.shared_cells(p, s, LEGACY_GRID),
}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    return read_people(spark, d), read_infected(spark, d)


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_no_nested_loops_or_python(tables, name):
    text = plan_text(OPERATORS[name](*tables))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans {node}"


@pytest.mark.parametrize("name", ["at_risk_exact", "at_risk_per_cell", "contact_counts"])
def test_copies_are_never_broadcast(tables, name):
    # The tables are tiny, as are the sizes that Spark estimates for the copies of large ones.
    text = plan_text(OPERATORS[name](*tables))
    assert "SortMergeJoin" in text and "BroadcastExchange" not in text


def test_adaptive_cells_are_not_copied_for_every_level(tables):
    assert "Generate" not in plan_text(adaptive.adaptive_cells(*tables))


def test_scan_reads_only_point_columns(tables):
    text = plan_text(contacts.contact_counts(*tables, grid=None))
    assert "ReadSchema: struct<pid:bigint,x:double,y:double>" in text
    assert "seen_at" not in text and "extra" not in text


def test_distance_test_is_inside_the_join(tables):
    text = plan_text(contacts.distance_join(*tables, grid=None))
    assert "SortMergeJoin" in text or "ShuffledHashJoin" in text or "BroadcastHashJoin" in text
    join_lines = [ln for ln in text.splitlines() if "Join" in ln and "SQRT" in ln.upper()]
    assert join_lines, "the distance test should be the join's residual condition"


SKEW_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
             "spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def small_skew_thresholds(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("op", ["at_risk", "contact_counts", "at_risk_per_cell"])
def test_hot_cell_is_split_at_runtime(spark, small_skew_thresholds, op):
    """A third of the people rows in one cell: adaptive execution splits that
    partition of the distance join, and the answer stays exact."""
    import random

    from brute import counts, exact_pairs

    rng = random.Random(1)
    rows = [(i, rng.uniform(0, 600), rng.uniform(0, 600)) for i in range(2000)]
    rows += [(999999999999, 40 + rng.random(), 40 + rng.random()) for _ in range(1000)]
    srows = [(10**6 + i, rng.uniform(0, 600), rng.uniform(0, 600)) for i in range(200)] + [(5, 41.0, 41.0)] * 5
    people = spark.createDataFrame(rows, "pid BIGINT, x DOUBLE, y DOUBLE").repartition(16)
    sources = spark.createDataFrame(srows, "pid BIGINT, x DOUBLE, y DOUBLE")
    if op == "at_risk_per_cell":
        from brute import grid_pairs, legacy_cell

        df = contacts.at_risk_per_cell(people, sources, LEGACY_GRID)
        got = sorted(r["pid"] for r in df.collect())
        expected = sorted(p for p, _ in {(pid, legacy_cell(x, y)) for pid, x, y in rows
                                         if grid_pairs([(pid, x, y)], srows)})
        assert got == expected
    elif op == "at_risk":
        df = contacts.at_risk(people, sources, grid=None)
        got = sorted(r["pid"] for r in df.collect())
        assert got == sorted({p for _, p, _ in exact_pairs(rows, srows)})
    else:
        df = contacts.contact_counts(people, sources, grid=None)
        got = {r["source_id"]: r["contacts"] for r in df.collect()}
        assert got == counts(srows, exact_pairs(rows, srows))
    assert "SortMergeJoin(skew=true)" in plan_text(df)


def test_per_cell_dedup_needs_no_shuffle_of_its_own(spark, tables):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(contacts.at_risk_per_cell(*tables, LEGACY_GRID))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One exchange per side of the join, none between the join and the per-cell dedup.
    assert text.count("Exchange hashpartitioning") == 2


def test_alerts_split_a_crowd_of_reports(spark, small_skew_thresholds):
    from nearfield.streaming.contacts import prepare_static_sources, report_alerts

    reports = spark.range(3000).selectExpr("id AS pid", "IF(id % 3 = 0, 41D, id % 600) AS x",
                                           "IF(id % 3 = 0, 41D, id % 590) AS y",
                                           "CAST(NULL AS TIMESTAMP) AS seen_at").repartition(16)
    sources = spark.range(400).selectExpr("id AS pid", "CAST(id AS DOUBLE) AS x", "CAST(id AS DOUBLE) AS y")
    alerts = report_alerts(reports, prepare_static_sources(sources))
    assert {r["contacts"] for r in alerts.filter("x = 41 and y = 41").collect()} == {9}
    alerts.collect()
    assert "SortMergeJoin(skew=true)" in plan_text(alerts)


def test_every_crowded_cell_is_split(spark):
    from nearfield.config import SkewPolicy
    from nearfield.operators.join import exact_search, finite_sources, slice_plan

    search = exact_search(6.0)
    people = spark.range(60_000).selectExpr("id AS pid", "CAST(id % 20000 * 12 AS DOUBLE) AS x", "1D AS y")
    keyed = people.select(*[k.alias(n) for k, n in zip(search.person_keys(people.x, people.y), search.keys)])
    copies = search.copies(finite_sources(people.limit(1)))
    plan = slice_plan(keyed, copies, search.keys, SkewPolicy(rows_per_task=2))
    assert plan.count() == 20_000 and {r["a"] for r in plan.select("a").distinct().collect()} == {2}
    crowd = slice_plan(keyed.limit(1000).selectExpr("0L AS k0", "0L AS k1"), copies, search.keys,
                       SkewPolicy(pairs_per_task=10))
    assert crowd.filter("k0 = 0 and k1 = 0").first()["a"] == 100


def test_a_hot_node_is_spread_over_tasks(spark, small_skew_thresholds):
    from pyspark.sql import functions as F

    from nearfield.operators.components import HOT_SHARE, SPLIT_ROWS, join_split

    edges = spark.range(1_500_000).selectExpr("IF(id % 3 = 0, 7L, id) AS u", "id AS v")
    lookup = edges.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("rows"))
    joined = join_split(edges, lookup, "u",
                        max(SPLIT_ROWS, 1_500_000 // HOT_SHARE)).withColumn("task", F.spark_partition_id())
    hot = joined.filter("u = 7").groupBy("task").count().collect()
    assert sum(r["count"] for r in hot) == 500_001 and len(hot) > 1
