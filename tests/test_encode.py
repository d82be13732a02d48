"""Scaling of category sets to coordinates."""

import math

import numpy as np
import pytest

from placegraph.operators.encode import additive_constant, mds_coordinates

# a made-up star: the leaves are further from each other than any flat picture allows
STAR = np.array([[0, 1, 1, 1], [1, 0, 2, 2], [1, 2, 0, 2], [1, 2, 2, 0]], float)


def smallest_eigenvalue(distances):
    h = np.eye(len(distances)) - 1 / len(distances)
    return np.linalg.eigvalsh(-0.5 * h @ distances ** 2 @ h)[0]


def test_the_constant_is_the_smallest_that_makes_distances_euclidean():
    more = additive_constant(STAR)
    apart = 1 - np.eye(4)
    assert smallest_eigenvalue(STAR) < -0.01
    assert smallest_eigenvalue(STAR + more * apart) > -1e-9
    assert smallest_eigenvalue(STAR + (more - 0.01) * apart) < -1e-4
    assert additive_constant(apart) == pytest.approx(0.0, abs=1e-12)


def test_distances_keep_their_order(spark):
    sets = {1: "ab", 2: "a", 3: "b", 4: "abc", 5: "cd", 6: "d", 7: "ba"}
    pois = spark.createDataFrame([(i, list(s)) for i, s in sets.items()], "poi_id bigint, categories array<string>")
    at = {r.poi_id: r.coordinate for r in mds_coordinates(pois, dims=6).collect()}
    jaccard = {(i, j): 1 - len(set(sets[i]) & set(sets[j])) / len(set(sets[i]) | set(sets[j])) for i in sets for j in sets if i < j}
    added = {round(math.dist(at[i], at[j]) - d, 6) for (i, j), d in jaccard.items() if d > 0}
    assert len(added) == 1 and added.pop() >= 0
    assert at[7] == pytest.approx(at[1])


def test_pois_without_categories(spark):
    pois = spark.createDataFrame([(1, None), (2, []), (3, ["a"])], "poi_id bigint, categories array<string>")
    assert {r.poi_id for r in mds_coordinates(pois).collect()} == {1, 2, 3}
    assert mds_coordinates(pois.limit(0)).count() == 0
