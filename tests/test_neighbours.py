"""Nearest members of a group against a comparison of all pairs, on values made up for the tests."""

import random

import pytest

from costlens.operators.neighbours import nearest


def all_pairs(members, count):
    found = {}
    for group, key, value in members:
        others = [(max(value, v) / min(value, v), k) for g, k, v in members if g == group and k != key]
        found[group, key] = [k for _, k in sorted(others)[:count]]
    return found


@pytest.mark.parametrize("count, block", [(3, 3), (3, 7), (10, 4096)])
def test_nearest_equals_comparing_all_pairs(spark, count, block):
    rng = random.Random(7)
    members = [("many", f"k{i:03d}", float(rng.choice([1, 2, 3, 5, 8, 13, rng.randint(1, 5000)]))) for i in range(200)]
    members += [("equal", f"e{i:02d}", 4.0) for i in range(30)] + [("one", "alone", 9.0), ("two", "a", 1.0), ("two", "b", 1e12)]
    found = nearest(spark.createDataFrame(members, "grp string, id string, size double"), ["grp"], "size", "id", count, block)
    assert {(r.grp, r.id): r.neighbours for r in found.collect()} == all_pairs(members, count)


def test_nearest_of_an_empty_table(spark):
    assert nearest(spark.createDataFrame([], "grp string, id string, size double"), ["grp"], "size", "id").count() == 0
