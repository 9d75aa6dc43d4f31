"""Validation reports on odd rows: repeated ids, unusable and out-of-range positions."""

import math

from nearfield.operators import validation


def test_repeated_ids(points):
    df = points([(1, 1, 1), (1, 1, 1), (1, 2, 2), (2, 5, 5), (3, None, 1), (3, None, 1),
                 (4, math.nan, 0), (4, math.nan, 0), (5, 0.0, 0), (5, -0.0, 0)])
    got = sorted(tuple(r) for r in validation.repeated_ids(df).collect())
    assert got == [(1, 3, 2), (3, 2, 1), (4, 2, 1), (5, 2, 1)]


def test_invalid_coordinates(points):
    people = points([(1, math.nan, 1), (2, 1, math.inf), (3, -math.inf, 0), (4, None, 0), (5, 1, 1)])
    sources = points([(9, 1, None), (10, 2, 2)])
    got = sorted((r["input"], r["pid"]) for r in validation.invalid_coordinates(people, sources).collect())
    assert got == [("infected", 9), ("people", 1), ("people", 2), ("people", 3), ("people", 4)]


def test_out_of_extent_points(points):
    people = points([(1, -0.5, 10), (2, 10000, 10), (3, 10070, -2), (4, 5, -0.01), (5, 9999.99, 0),
                     (6, math.nan, -5), (7, -math.inf, 3)])
    sources = points([(8, 3, -1)])
    got = sorted((r["input"], r["pid"], r["side"]) for r in validation.out_of_extent_points(people, sources).collect())
    assert got == [("infected", 8, "south"), ("people", 1, "west"), ("people", 2, "east"),
                   ("people", 3, "east"), ("people", 4, "south")]
