"""Jobs run again with the same output folder, and streams read tables in either layout."""

import os
from glob import glob

import pytest
from pyspark.sql import functions as F

from placegraph.operators.anonymise import jitter_point
from placegraph.plans import jobs
from placegraph.functions.terms import wkt_lon
from placegraph.streaming.ingest import rating_updates


@pytest.fixture()
def folder_tables(spark, data_root, scratch):
    """The smallest tables, each stored as a folder of several part files."""
    for name in ("poi_lines", "term_lines", "review_lines"):
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_poi_table_can_be_built_again(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    first = jobs.poi_table_build(spark, tables, f"{scratch}/out").count()
    assert jobs.poi_table_build(spark, tables, f"{scratch}/out").count() == first > 0


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_stream_reads_every_line_once_and_resumes(spark, data_root, folder_tables, layout, scratch):
    tables = folder_tables if layout == "folder" else os.path.join(data_root, "sf0.001")
    first = jobs.ntriples_ingest_stream(spark, tables, f"{scratch}/stream-{layout}").count()
    again = jobs.ntriples_ingest_stream(spark, tables, f"{scratch}/stream-{layout}")
    assert again.count() == first == again.select("line_id").distinct().count() > 0


def test_jittered_points_near_zero_stay_readable(spark):
    made_up = spark.range(20).select(F.lit("POINT(0 0)").alias("p"), F.concat(F.lit("s"), "id").alias("s"))
    moved = made_up.select(jitter_point(F.col("p"), F.col("s")).alias("p"))
    assert moved.where(wkt_lon(F.col("p")).isNull()).count() == 0


def test_rating_table_has_one_row_per_poi_after_more_lines_arrive(spark, data_root, scratch):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "review_lines.parquet"))
    parts = [lines.where("line_id % 2 = 0"), lines.where("line_id % 2 = 1").unionByName(lines.limit(20))]
    for part in parts:
        part.write.mode("append").parquet(f"{scratch}/review_lines.parquet")
        found = jobs.review_rating_stream(spark, scratch, f"{scratch}/out")
    again = jobs.review_rating_stream(spark, scratch, f"{scratch}/out")
    want = sorted(map(repr, rating_updates(lines).collect()))
    assert sorted(map(repr, found.collect())) == sorted(map(repr, again.collect())) == want != []


def test_comparison_scores_every_clustering(spark, data_root, scratch):
    found = jobs.clustering_comparison_job(spark, os.path.join(data_root, "sf0.001"), scratch).collect()
    assert len({(r.algorithm, r.metric) for r in found}) == len(found) == 20
    assert len({r.pois for r in found}) == 1 and all(1 <= r.clusters <= 11 for r in found)
    assert all(r.value is None or (-1 if r.metric == "silhouette" else 0) <= r.value <= 1 for r in found)


def test_stream_without_a_folder_resumes_for_the_same_tables(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    first, again = (jobs.ntriples_ingest_stream(spark, tables) for _ in range(2))
    assert first.count() == again.count() > 0
    assert first.inputFiles() == again.inputFiles()


def test_rating_stream_takes_waiting_files_together(spark, folder_tables, scratch):
    jobs.review_rating_stream(spark, folder_tables, f"{scratch}/together")
    assert len(glob(f"{scratch}/together/checkpoint/commits/[0-9]*")) == 1


def test_triple_stream_takes_waiting_files_together(spark, folder_tables, scratch):
    jobs.ntriples_ingest_stream(spark, folder_tables, f"{scratch}/together")
    for sink in ("triples", "rejects"):
        assert len(glob(f"{scratch}/together/checkpoint/{sink}/commits/[0-9]*")) == 1
