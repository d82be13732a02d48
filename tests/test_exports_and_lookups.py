"""Records of clusters, distances of requested pairs, rejected rows and estimates with a promised accuracy."""

import random

import pytest
from placegraph.operators.quantiles import approx_quartiles
from placegraph.sources.delimited import delimited_rejects, read_delimited_pois


@pytest.fixture(scope="module")
def members(spark):
    rows = [("r", i % 2, i, i + 0.5, -i / 4, ["bar", "café"] if i else [], None) for i in range(9, -1, -1)]
    return spark.createDataFrame(rows, "run_id string, cluster_id bigint, poi_id bigint, lon double, lat double, categories array<string>, review double")


def test_estimated_quartiles_lie_within_one_percent_of_the_rank(spark):
    draw = random.Random(2)
    values = {"wide": sorted(draw.lognormvariate(0, 3) for _ in range(20000)), "one": [5.0]}
    frame = spark.createDataFrame([(p, v) for p, vs in values.items() for v in vs] + [("one", float("nan")), ("one", None)], "property string, value double")
    for r in approx_quartiles(frame).collect():
        vs = values[r.property]
        assert r.n == len(vs)
        for q, share in ((r.q1, 0.25), (r.q3, 0.75)):
            assert q in vs and abs(vs.index(q) - share * len(vs)) <= max(1, 0.01 * len(vs))


def test_every_delimited_line_is_kept_or_rejected(spark):
    kept = ["1;16.3;48.2;5;bar,pub", '+2;1e1;-4;;"a, b"', "3;1;2;3,5;;more"]
    rejected = ["id;lon;lat;score;keywords", "4;16,3;48.2;5;bar", "x5;1;2;3;a", "6;1;2;3", "", "7;;2;3;a"]
    lines = spark.createDataFrame(list(enumerate(kept + rejected)), "row_id bigint, line string")
    assert {tuple(r) for r in delimited_rejects(lines).collect()} == set(list(enumerate(kept + rejected))[len(kept):])
    found = {r.poi_id: (r.lon, r.lat, r.score, r.keywords) for r in read_delimited_pois(lines).collect()}
    assert found == {1: (16.3, 48.2, 5.0, ["bar", "pub"]), 2: (10.0, -4.0, None, ["a", "b"]), 3: (1.0, 2.0, None, [])}
