"""Exports read back: clusters, similarity pairs, encodings and outlier triples."""

import os

import pytest
from placegraph.plans import jobs, queries
from placegraph.sinks.writers import require_same_rows


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_a_lost_row_is_told(spark):
    with pytest.raises(ValueError, match="1 rows lost and 0 rows added"):
        require_same_rows(spark.range(3), spark.range(2), "numbers")


def test_encodings_cover_every_poi(spark, tables, scratch):
    found = jobs.encoding_exports(spark, tables, scratch).collect()
    pois = {r.poi_id: set(r.categories) for r in queries.pois(spark, tables).collect()}
    names = sorted(set().union(*pois.values()))
    for encoding, dims in (("onehot", len(names)), ("word2vec", 100), ("mds", 2)):
        mine = [r for r in found if r.encoding == encoding]
        assert sorted(r.poi_id for r in mine) == sorted(pois) and {r.dims for r in mine} == {dims}
    assert all({names[p] for p in r.positions} == pois[r.poi_id] and set(r["values"]) <= {1.0} for r in found if r.encoding == "onehot")


def test_outlier_triples_come_back(spark, tables, scratch):
    assert jobs.outlier_triples_roundtrip(spark, tables, scratch).count() == queries.outliers(spark, tables).count() > 0


def test_read_outliers_are_stored_and_not_parsed_again(spark, tables, scratch):
    files = jobs.outlier_triples_roundtrip(spark, tables, scratch).inputFiles()
    assert files and all(f.endswith(".parquet") for f in files)


def test_repeated_null_and_added_rows_are_told(spark):
    written, read = ([(1, None)] * 3 + [(2, "b")], [(1, None), (2, "b"), (3, "c")])
    frames = [spark.createDataFrame(rows, "number int, name string") for rows in (written, read)]
    require_same_rows(frames[0], frames[0], "names")
    with pytest.raises(ValueError, match="2 rows lost and 1 rows added"):
        require_same_rows(*frames, "names")
