"""Who probably infected whom, and the outbreaks that follow from it.

Each infected person is linked to the likeliest infector: of those who were near and were
reported shortly before, the nearest one.  Infectors were always reported earlier, so the links
form trees.  They are followed by doubling: in every round each person's link skips to where
the person at its end points, so trees of any depth take few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfield.config import RADIUS
from nearfield.functions.days import MICROS_PER_DAY
from nearfield.functions.geometry import distance, finite_position
from nearfield.operators.spacetime import SPACE, place, reach
from nearfield.session import Scratch

SERIAL_DAYS = 14


def likeliest_infectors(sources: DataFrame, radius: float = RADIUS, days: int = SERIAL_DAYS) -> DataFrame:
    """``pid, infector_id`` for everyone with a candidate: someone else with a row closer than
    ``radius`` to one of theirs, first reported before them by at most ``days`` days.  The
    nearest candidate counts, among equally near ones the smallest id."""
    first = sources.groupBy("pid").agg(F.min(F.unix_micros("reported_at")).alias("first")).filter("first IS NOT NULL")
    spots = sources.filter(finite_position(F.col("x"), F.col("y"))).select("pid", "x", "y").distinct().join(first, "pid")
    by = reach(spots.select(*[F.col(c).alias(f"by_{c}") for c in spots.columns]), radius, "by_x", "by_y")
    apart = distance(F.col("x"), F.col("y"), F.col("by_x"), F.col("by_y"))
    earlier = F.col("first") - F.col("by_first")
    near = (place(spots, radius).join(by, list(SPACE))
            .filter((F.col("pid") != F.col("by_pid")) & (earlier > 0) & (earlier <= days * MICROS_PER_DAY) & (apart < radius)))
    best = near.groupBy("pid").agg(F.min(F.struct(apart.alias("dist"), F.col("by_pid").alias("infector_id"))).alias("best"))
    return best.select("pid", "best.infector_id")


def infection_trees(sources: DataFrame, radius: float = RADIUS, days: int = SERIAL_DAYS) -> DataFrame:
    """``pid, infector_id, index_case, generation, infected_others`` for every infected person.

    ``index_case`` is where the chain of infectors ends, ``generation`` its length; people without
    an infector are their own index case.
    """
    scratch = Scratch(sources.sparkSession, "infections")
    links = scratch.keep(sources.select("pid").distinct().join(likeliest_infectors(sources, radius, days), "pid", "left"))
    chains, path = scratch.write(links.select("pid", F.coalesce("infector_id", "pid").alias("up"),
                                              F.col("infector_id").isNotNull().cast("bigint").alias("steps"),
                                              F.col("infector_id").isNotNull().alias("open")))
    while not chains.filter("open").isEmpty():
        ahead = chains.select(F.col("pid").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"))
        # A chain is followed to its end once its last link leads to someone without an infector.
        following = (chains.filter("open").join(ahead, "up")
                     .select("pid", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"),
                             (F.col("more") > 0).alias("open")))
        before, (chains, path) = path, scratch.write(chains.filter("NOT open").unionByName(following))
        scratch.remove(before)
    others = links.filter("infector_id IS NOT NULL").groupBy(F.col("infector_id").alias("pid")).agg(
        F.count(F.lit(1)).alias("infected_others"))
    return (links.join(chains, "pid").join(others, "pid", "left")
            .select("pid", "infector_id", F.col("up").alias("index_case"), F.col("steps").alias("generation"),
                    F.coalesce("infected_others", F.lit(0).cast("bigint")).alias("infected_others")))
