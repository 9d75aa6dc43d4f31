"""Streaming jobs: results after several landed files equal the batch answer, and a
restart from the checkpoint neither loses nor repeats rows."""

import os

import pytest

from brute import counts, exact_pairs
from nearfield.config import SkewPolicy
from nearfield.sources.tables import INFECTED_SCHEMA, LINES_SCHEMA, PEOPLE_SCHEMA, points
from nearfield.streaming import contacts as streams

PEOPLE = [(1, 103, 104), (2, 100, 100), (3, 206, 200), (4, 310, 300), (6, 2, 2), (7, -1, 1), (1, 98, 99),
          (8, 304, 303), (8, 304, 303)]
FIRST = [(100, 100, 100), (103, 304.5, 300)]
SECOND = [(106, 1, 1), (100, 101, 100), (105, 500, 500)]


def land(spark, folder, rows, name, schema=INFECTED_SCHEMA):
    df = spark.createDataFrame([(p, float(x), float(y), None, None) for p, x, y in rows], schema)
    df.coalesce(1).write.parquet(os.path.join(folder, name))


@pytest.fixture
def people_df(points):
    return points(PEOPLE)


def test_contact_counts_stream(spark, people_df, fresh_dir):
    inbox = os.path.join(fresh_dir, "inbox")
    os.makedirs(inbox)
    side = streams.prepare_static(people_df)
    out, ckpt = os.path.join(fresh_dir, "counts"), os.path.join(fresh_dir, "ckpt")

    def run():
        stream = spark.readStream.schema(INFECTED_SCHEMA).parquet(inbox + "/*")
        streams.start_contact_counts(points(stream), side, out, ckpt).awaitTermination()
        return {r["source_id"]: r["contacts"] for r in streams.current_counts(spark, out).collect()}

    land(spark, inbox, FIRST, "a")
    assert run() == counts(FIRST, exact_pairs(PEOPLE, FIRST))
    land(spark, inbox, SECOND, "b")
    assert run() == counts(FIRST + SECOND, exact_pairs(PEOPLE, FIRST + SECOND))
    # Nothing new: a restart changes nothing.
    assert run() == counts(FIRST + SECOND, exact_pairs(PEOPLE, FIRST + SECOND))


def test_at_risk_stream_appends_each_id_once(spark, people_df, fresh_dir):
    inbox = os.path.join(fresh_dir, "inbox")
    os.makedirs(inbox)
    side = streams.prepare_static(people_df)
    out, ckpt = os.path.join(fresh_dir, "at_risk"), os.path.join(fresh_dir, "ckpt")

    def run():
        stream = spark.readStream.schema(INFECTED_SCHEMA).parquet(inbox + "/*")
        streams.start_at_risk(points(stream), side, out, ckpt).awaitTermination()
        return sorted(r["pid"] for r in streams.exposed_ids(spark, out).collect())

    land(spark, inbox, FIRST, "a")
    assert run() == sorted({p for _, p, _ in exact_pairs(PEOPLE, FIRST)})
    land(spark, inbox, SECOND, "b")
    assert run() == sorted({p for _, p, _ in exact_pairs(PEOPLE, FIRST + SECOND)})


def test_exposure_alerts_stream(spark, points, fresh_dir):
    inbox = os.path.join(fresh_dir, "inbox")
    os.makedirs(inbox)
    sources = points(FIRST + SECOND)
    out, ckpt = os.path.join(fresh_dir, "alerts"), os.path.join(fresh_dir, "ckpt")
    land(spark, inbox, PEOPLE[:5], "a", PEOPLE_SCHEMA)
    land(spark, inbox, PEOPLE[5:], "b", PEOPLE_SCHEMA)
    stream = spark.readStream.schema(PEOPLE_SCHEMA).parquet(inbox + "/*")
    static = streams.prepare_static_sources(sources)
    streams.start_exposure_alerts(stream, static, out, ckpt).awaitTermination()
    got = sorted((r["pid"], r["x"], r["y"], r["contacts"]) for r in streams.exposure_alerts(spark, out).collect())
    expected = []
    for pid, x, y in PEOPLE:
        n = len(exact_pairs([(pid, x, y)], FIRST + SECOND))
        if n:
            expected.append((pid, float(x), float(y), n))
    assert got == sorted(expected)


def test_validated_stream_quarantines_bad_lines(spark, people_df, fresh_dir):
    inbox = os.path.join(fresh_dir, "inbox")
    os.makedirs(inbox)
    side = streams.prepare_static(people_df)
    # Made-up source lines, two of them malformed.
    lines = ["100,100,100", "103, 304.5 ,300,extra", "bad line", "106,1,1", "107,x,1"]
    spark.createDataFrame([(v,) for v in lines], LINES_SCHEMA).coalesce(1).write.parquet(inbox + "/a")
    base = fresh_dir
    q1, q2 = streams.start_validated_contact_counts(
        spark.readStream.schema(LINES_SCHEMA).parquet(inbox + "/*"), side, base + "/counts", base + "/bad",
        base + "/ckpt")
    q1.awaitTermination()
    q2.awaitTermination()
    good = [(100, 100, 100), (103, 304.5, 300), (106, 1, 1)]
    got = {r["source_id"]: r["contacts"] for r in streams.current_counts(spark, base + "/counts").collect()}
    assert got == counts(good, exact_pairs(PEOPLE, good))
    bad = sorted((r["line"], r["reason"]) for r in spark.read.parquet(base + "/bad").collect())
    assert bad == [("107,x,1", "bad_x"), ("bad line", "too_few_fields")]


def test_split_static_side_gives_the_same_counts(spark, fresh_dir):
    # Every cell with more than two people rows is split, so the sliced path runs.
    tiny = SkewPolicy(rows_per_task=2)
    crowd = PEOPLE + [(20 + i, 100.0 + i / 10, 100.5) for i in range(12)]
    people = spark.createDataFrame([(p, float(x), float(y)) for p, x, y in crowd], "pid BIGINT, x DOUBLE, y DOUBLE")
    side = streams.prepare_static(people, skew=tiny)
    inbox = os.path.join(fresh_dir, "inbox")
    os.makedirs(inbox)
    land(spark, inbox, FIRST + SECOND, "a")
    out, ckpt = os.path.join(fresh_dir, "counts"), os.path.join(fresh_dir, "ckpt")
    stream = spark.readStream.schema(INFECTED_SCHEMA).parquet(inbox + "/*")
    streams.start_contact_counts(points(stream), side, out, ckpt).awaitTermination()
    got = {r["source_id"]: r["contacts"] for r in streams.current_counts(spark, out).collect()}
    side.release()
    assert got == counts(FIRST + SECOND, exact_pairs(crowd, FIRST + SECOND))


def test_stop_after_one_batch_then_restart(spark, people_df, fresh_dir):
    import time

    inbox = os.path.join(fresh_dir, "inbox")
    os.makedirs(inbox)
    parts = [FIRST, SECOND, [(107, 2, 3), (100, 100, 100)]]
    for i, rows in enumerate(parts):
        land(spark, inbox, rows, f"part{i}")
    side = streams.prepare_static(people_df)
    out, ckpt = os.path.join(fresh_dir, "counts"), os.path.join(fresh_dir, "ckpt")

    def start(trigger):
        stream = (spark.readStream.schema(INFECTED_SCHEMA).option("maxFilesPerTrigger", 1)
                  .parquet(inbox + "/*/*.parquet"))
        return streams.start_contact_counts(points(stream), side, out, ckpt, trigger=trigger)

    # Stop the stream as soon as its first one-file batch is done, as a failure would.
    query = start({"processingTime": "2 seconds"})
    deadline = time.time() + 120
    while query.lastProgress is None and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    start({"availableNow": True}).awaitTermination()
    got = {r["source_id"]: r["contacts"] for r in streams.current_counts(spark, out).collect()}
    everything = [r for rows in parts for r in rows]
    assert got == counts(everything, exact_pairs(PEOPLE, everything))
    side.release()


def test_alerts_after_a_stop_and_restart(spark, points, fresh_dir):
    inbox, out, ckpt = (os.path.join(fresh_dir, n) for n in ("inbox", "alerts", "ckpt"))
    static = streams.prepare_static_sources(points(FIRST + SECOND))
    seen = []
    for k, rows in enumerate([PEOPLE[:4], PEOPLE[4:], []]):
        if rows:
            land(spark, inbox, rows, f"part{k}", PEOPLE_SCHEMA)
        seen += rows
        stream = spark.readStream.schema(PEOPLE_SCHEMA).parquet(inbox + "/*")
        streams.start_exposure_alerts(stream, static, out, ckpt).awaitTermination()
        got = sorted((r["pid"], r["contacts"]) for r in streams.exposure_alerts(spark, out).collect())
        assert got == sorted((p, n) for p, x, y in seen if (n := len(exact_pairs([(p, x, y)], FIRST + SECOND))))


def test_validated_stream_after_a_stop_and_restart(spark, people_df, fresh_dir):
    side = streams.prepare_static(people_df)
    # Made-up source lines.
    for k, lines in enumerate([["100,100,100", "bad line"], ["100,101,100", "106,1,1", "107,x,1"]]):
        spark.createDataFrame([(v,) for v in lines], LINES_SCHEMA).coalesce(1).write.parquet(f"{fresh_dir}/inbox/{k}")
        for query in streams.start_validated_contact_counts(
                spark.readStream.schema(LINES_SCHEMA).parquet(fresh_dir + "/inbox/*"), side, fresh_dir + "/counts",
                fresh_dir + "/bad", fresh_dir + "/ckpt"):
            query.awaitTermination()
    good = [(100, 100, 100), (100, 101, 100), (106, 1, 1)]
    got = streams.current_counts(spark, fresh_dir + "/counts").collect()
    assert sorted(map(tuple, got)) == sorted(counts(good, exact_pairs(PEOPLE, good)).items())
    assert spark.read.parquet(fresh_dir + "/bad").count() == 2


def test_streams_without_contacts_or_sources(spark, points, fresh_dir):
    from nearfield.plans import streaming_queries, upsert

    far = spark.createDataFrame([(1, 9000.0, 9000.0, None, None)], PEOPLE_SCHEMA)
    for name, sources in (("none", []), ("far", [(100, 1.0, 1.0, None, None)])):
        folder = f"{fresh_dir}/{name}"
        far.coalesce(1).write.parquet(f"{folder}/people.parquet")
        spark.createDataFrame(sources, INFECTED_SCHEMA).coalesce(1).write.parquet(f"{folder}/infected.parquet")
        for query in (streaming_queries.streaming_at_risk, streaming_queries.streaming_exposure_alerts,
                      upsert.at_risk_upsert):
            assert query(spark, folder).collect() == []
        got = streaming_queries.streaming_contact_counts(spark, folder).collect()
        assert [tuple(r) for r in got] == [(100, 0)][:len(sources)]
