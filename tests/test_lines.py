"""Text scans, the quarantine of bad lines, the text sinks and the text jobs end to end.

All lines below are made up for the tests.
"""

import math
import os

import pytest
from pyspark.sql import functions as F
from nearfield.sources import sinks

GOOD = {
    "1,2,3,extra": (1, 2.0, 3.0),
    "+7, 7.5 ,1e3": (7, 7.5, 1000.0),
    " 12,1,1": (12, 1.0, 1.0),
    "2147483648,1,1": (2147483648, 1.0, 1.0),
    "8,77,77.0": (8, 77.0, 77.0),
    "9,7.356200e+02,-3": (9, 735.62, -3.0),
    "10,NaN,Infinity": (10, math.nan, math.inf),
    "11,-Infinity,.5,a,b,c": (11, -math.inf, 0.5),
}
BAD = {
    "pid,x,y": "bad_id",
    "": "blank",
    "   ": "blank",
    "1,2": "too_few_fields",
    "12;1;1": "too_few_fields",
    "7.0,1,1": "bad_id",
    '"1",2,3': "bad_id",
    "99999999999999999999,1,1": "bad_id",
    "12,,4": "bad_x",
    "12,abc,4": "bad_x",
    "12,4,5 x": "bad_y",
    "12,4,": "bad_y",
    "1,2,3\r": "bad_y",
    "12\n,1,1": "bad_id",
}


def key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.fixture
def lines(spark):
    def make(values):
        return spark.createDataFrame([(v,) for v in values], "line STRING")
    return make


def write_text(folder, name, values):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("\n".join(values) + "\n")
    return path


def test_ids_round_trip(spark, points, fresh_dir):
    ids = points([(1, 0, 0), (22, 0, 0), (1234567890123, 0, 0)]).select("pid")
    folder = sinks.write_ids(ids, fresh_dir + "/out")
    assert folder.endswith("/out1")
    assert sorted(r["line"] for r in sinks.read_back(spark, folder).collect()) == ["1", "1234567890123", "22"]


def test_counts_round_trip(spark, fresh_dir):
    counts = spark.createDataFrame([(100, 3), (7, 0)], "source_id BIGINT, contacts BIGINT")
    folder = sinks.write_counts(counts, fresh_dir + "/out")
    assert folder.endswith("/out2")
    assert sorted(r["line"] for r in sinks.read_back(spark, folder).collect()) == ["(100,3)", "(7,0)"]


def test_writing_twice_fails(spark, points, fresh_dir):
    ids = points([(1, 0, 0)]).select("pid")
    sinks.write_ids(ids, fresh_dir + "/out")
    with pytest.raises(FileExistsError):
        sinks.write_ids(ids, fresh_dir + "/out")


def test_failed_write_leaves_nothing(spark, fresh_dir):
    boom = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("made-up failure")))
                                 .otherwise(F.col("id").cast("string")).alias("line"))
    with pytest.raises(Exception):
        sinks.write_lines(boom, fresh_dir + "/out1")
    assert os.listdir(fresh_dir) == []


PEOPLE_TEXT = ["1,103,104", "2,100,100", "3,206,200", "4,310,300,more", "6,2,2", "7,-1,1", "1,98,99"]
SOURCES_TEXT = ["100,100,100", "103,304.5,300", "106,1,1", "105,500,500"]
