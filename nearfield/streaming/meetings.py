"""Meetings with infected people, reported as soon as both position reports have streamed in.

The plane is cut into tiles, and reports just short of a tile are copied into it, so that two
reports that meet share a tile.  Each tile keeps its reports in the stream's state, packed into
one value, and compares what is new with them.  A report counts up to 72 hours after it was made,
and none is made after its batch; so once the newest report is 72 hours and the longest gap ahead
of a report, nothing that still counts can meet it, and it leaves the state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from nearfield.config import RADIUS
from nearfield.functions.geometry import cell_index, finite_position
from nearfield.functions.ranges import pairs_in_ranges
from nearfield.operators.meetings import MEETING_MINUTES
from nearfield.streaming.contacts import MAX_HOURS_LATE

# A tile is this many radii wide.
TILE_RADII = 50
_LATEST = MAX_HOURS_LATE * 3_600_000_000
# A report in a tile; ``over_x`` and ``over_y`` tell on which axes it was copied from the tile before.
_REPORT = np.dtype([("pid", "i8"), ("arrival_no", "i8"), ("x", "f8"), ("y", "f8"), ("at", "i8"), ("source", "?"),
                    ("over_x", "?"), ("over_y", "?")])
_MET = "source_id BIGINT, source_arrival_no BIGINT, pid BIGINT, arrival_no BIGINT, met BIGINT"


def meetings_in_tile(reports: np.ndarray, old: int, radius: float, gap: int) -> Iterator[pd.DataFrame]:
    """The meetings of sources in a tile's reports, of which the first ``old`` were compared before.

    A pair that shares several tiles is reported in the one that holds, on each axis, one of the two itself."""
    # Reports in strips as wide as the radius, by time within them: only three strips can hold a meeting.
    strip = np.minimum((reports["x"] - reports["x"].min()) // (radius * (1 + 1e-6)), 1000).astype(np.int64) + 1
    since = reports["at"] - reports["at"].min()
    key = strip * (int(since.max()) + 2 * gap + 1) + since
    order = np.argsort(key, kind="stable")
    fresh, reports, key = order >= old, reports[order], key[order]
    sources = np.flatnonzero(reports["source"])
    for step in (-1, 0, 1):
        middle = key[sources] + step * (int(since.max()) + 2 * gap + 1)
        for k, b in pairs_in_ranges(np.searchsorted(key, middle - gap), np.searchsorted(key, middle + gap, side="right")):
            a = sources[k]
            dx, dy = reports["x"][a] - reports["x"][b], reports["y"][a] - reports["y"][b]
            met = np.flatnonzero((np.sqrt(dx * dx + dy * dy) < radius) & (fresh[a] | fresh[b]))
            one, other = reports[a[met]], reports[b[met]]
            here = (one["pid"] != other["pid"]) & ~(one["over_x"] & other["over_x"]) & ~(one["over_y"] & other["over_y"])
            one, other = one[here], other[here]
            if len(one):
                yield pd.DataFrame({"source_id": one["pid"], "source_arrival_no": one["arrival_no"], "pid": other["pid"],
                                    "arrival_no": other["arrival_no"], "met": np.maximum(one["at"], other["at"])})


def _compare(radius: float, gap: int) -> Callable:
    def run(_: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        known, newest = [np.frombuffer(state.get[0], _REPORT)] if state.exists else [], 0
        old = sum(map(len, known))
        for frame in frames:
            part = np.empty(len(frame), _REPORT)
            for name in _REPORT.names:
                part[name] = frame[name].to_numpy()
            known.append(part)
            newest = max(newest, int(frame["batch"].max()))
        reports = np.concatenate(known)
        watermark = state.getCurrentWatermarkMs()
        # What still comes was made at most 72 hours before the newest batch.
        kept = reports[reports["at"] >= max(newest - _LATEST, watermark * 1000) - gap]
        if len(kept):
            state.update((kept.tobytes(),))
            state.setTimeoutTimestamp(max(watermark, (int(kept["at"].max()) + gap) // 1000) + 1)
        elif state.exists:
            state.remove()
        yield from meetings_in_tile(reports, old, radius, gap)

    return run


def start_meetings(reports_stream: DataFrame, sources: DataFrame, output_path: str, checkpoint: str,
                   radius: float = RADIUS, minutes: int = MEETING_MINUTES, trigger: dict | None = None) -> StreamingQuery:
    """Append ``source_id, source_arrival_no, pid, arrival_no, met_at`` to a Parquet table for every
    pair of reports that meet, one of them of a source.

    ``reports_stream`` arrives in order of ``batch_at``.  Reports without a time, or that arrive
    before it or over 72 hours after it, count nowhere.  If both are sources the pair is
    written in each direction.  A stop and restart loses and repeats nothing.
    """
    x, y, at, batch = F.col("x"), F.col("y"), F.unix_micros("seen_at"), F.unix_micros("batch_at")
    # Rows exactly at the watermark would be dropped, hence one second more.
    counted = (reports_stream.filter(finite_position(x, y) & (batch - at).between(0, _LATEST))
               .withWatermark("seen_at", f"{MAX_HOURS_LATE * 3600 + 1} seconds"))
    infected = sources.select("pid").distinct().withColumn("source", F.lit(True))
    placed = counted.join(infected, "pid", "left").select(
        "pid", "arrival_no", "x", "y", "seen_at", at.alias("at"), batch.alias("batch"),
        F.coalesce("source", F.lit(False)).alias("source"))
    width = TILE_RADII * radius
    for axis, v in (("x", x), ("y", y)):
        tiles = F.sequence(cell_index(v, width), cell_index(v + F.lit(radius * (1 + 1e-6)), width))
        placed = placed.withColumn(f"t{axis}", F.explode(tiles)).withColumn(
            f"over_{axis}", F.col(f"t{axis}") > cell_index(v, width))
    met = placed.groupBy("tx", "ty").applyInPandasWithState(
        _compare(radius, minutes * 60_000_000), _MET, "reports BINARY", "append", GroupStateTimeout.EventTimeTimeout)
    writer = (met.withColumn("met_at", F.timestamp_micros("met")).drop("met").writeStream.format("parquet")
              .outputMode("append").option("path", output_path).option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
