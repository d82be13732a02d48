"""Jobs: chains of operators that write their results.

Each job takes (spark, tables_dir, out_dir=None). Without ``out_dir`` it writes below the
output root of the session (``spark.placegraph.outputDir``, else a folder inside the
shared checkpoint folder), in a folder no earlier run used; versioned tables and streams keep
one folder for each tables folder, so a new run replaces or resumes the last. Each returns its main result
read back from what it wrote, so the caller sees exactly the stored rows.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from placegraph.operators import anonymise as A
from placegraph.operators import cluster as C
from placegraph.operators import dbscan as D
from placegraph.operators import encode as N
from placegraph.operators import evaluate as E
from placegraph.operators import exports as X
from placegraph.operators import outliers as O
from placegraph.operators import pois as P
from placegraph.operators.areas import similar_areas
from placegraph.operators.hotspots import cell_records, hot_cells
from placegraph.operators.labels import label_clusters
from placegraph.operators.records import poi_records
from placegraph.operators.silhouette import silhouette_euclidean, silhouette_jaccard, silhouette_one_hot
from placegraph.operators.subgraph import cluster_subgraph
from placegraph.plans import inputs as I
from placegraph.plans import queries as Q
from placegraph.session import new_output_dir, output_root, run_stamp
from placegraph.sinks.writers import (materialise, read_latest, require_same_rows, write_ntriples, write_outlier_triples, write_version)
from placegraph.sources.ntriples import ntriples_rejects, read_ntriples, read_ntriples_files
from placegraph.sources.tables import read_table, table_path
from placegraph.streaming import ingest as S
from placegraph.vocab import DEFAULT_VOCAB as V


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    """A new folder for this run, so that a job can run again with the same ``out_dir``."""
    return f"{out_dir.rstrip('/')}/{run_stamp()}" if out_dir else new_output_dir(spark, name)


def _lasting_out(spark: SparkSession, name: str, d: str, out_dir: str | None) -> str:
    """The same folder for every run over the same tables: for versioned tables and resumed streams."""
    if out_dir:
        return out_dir.rstrip("/")
    tables = hashlib.sha256(d.rstrip("/").encode()).hexdigest()[:16]
    return f"{output_root(spark)}/{name}/tables={tables}"


def outlier_detection_job(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Parse the base lines, quarantine rejects, write numeric and coordinate outliers as triples."""
    out = _out(spark, "outlier_detection", out_dir)
    lines = I.base_lines(spark, d)
    ntriples_rejects(lines).write.parquet(f"{out}/rejects")
    result = O.all_outliers(I.literal_triples(spark, d))
    result.write.parquet(f"{out}/outliers")
    stored = spark.read.parquet(f"{out}/outliers")
    write_outlier_triples(stored, f"{out}/outliers_nt")
    return stored


def poi_table_build(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Assemble the POI table from the three line tables and write it as a new table version."""
    out = _lasting_out(spark, "poi_table", d, out_dir)
    for name in ("poi_lines", "term_lines", "review_lines"):
        write_version(ntriples_rejects(read_table(spark, d, name)), f"{out}/rejects/{name}")
    write_version(I.pois(spark, d), f"{out}/pois")
    return read_latest(spark, f"{out}/pois")


def _category_clusterings(spark: SparkSession, pois: DataFrame, out: str, k: int) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Cluster POIs by category in four ways; assignments and encodings are written to ``out``.

    Returns the assignments (run_id, cluster_id, poi_id) and each k-means run's (poi_id, vector).
    """
    found = {"onehot": N.one_hot(pois).withColumnRenamed("features", "vector"), "word2vec": N.word2vec_encoding(pois),
             "mds": N.mds_coordinates(pois).withColumnRenamed("coordinate", "vector")}
    encodings, runs = {}, {}
    for name, encoding in found.items():
        encoding.write.parquet(f"{out}/encodings/{name}")
        encodings[f"kmeans_{name}"] = spark.read.parquet(f"{out}/encodings/{name}")
        runs[f"kmeans_{name}"] = C.kmeans(encodings[f"kmeans_{name}"], k, 5, seed=1, features_col="vector")
    runs["pic"] = C.power_iteration(pois, k, 1)
    named = [found.select(F.lit(name).alias("run_id"), "cluster_id", "poi_id") for name, found in runs.items()]
    reduce(DataFrame.unionByName, named).write.parquet(f"{out}/assignments")
    return spark.read.parquet(f"{out}/assignments"), encodings


def category_clustering_job(spark: SparkSession, d: str, out_dir: str | None = None,
                            k: int = 10) -> DataFrame:
    """Encode categories four ways, cluster each with k, label, and export clusters as JSON.

    Returns (run_id, cluster_id, poi_id) for the four clusterings.
    """
    out = _out(spark, "category_clustering", out_dir)
    I.pois(spark, d).write.parquet(f"{out}/pois")
    pois = spark.read.parquet(f"{out}/pois")
    assigned, _ = _category_clusterings(spark, pois, out, k)
    members = materialise(E.cluster_members(assigned, pois), "cluster_members")  # read for labels, records and sizes
    labels = label_clusters(members)
    labels.write.json(f"{out}/labels")
    X.cluster_records(members).write.json(f"{out}/clusters")
    X.run_summaries(members).write.json(f"{out}/summary")
    return assigned


def clustering_comparison_job(spark: SparkSession, d: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """Cluster POIs by category in four ways and score each by five metrics, to choose the best.

    Power iteration leaves out POIs that share no category with others; here they form one more
    cluster. Silhouettes use the distances that each way works with.
    """
    out = _out(spark, "clustering_comparison", out_dir)
    I.pois(spark, d).write.parquet(f"{out}/pois")
    pois = spark.read.parquet(f"{out}/pois")
    assigned, encodings = _category_clusterings(spark, pois, f"{out}/clusterings", k)
    assigned.withColumn("cluster_id", F.coalesce("cluster_id", F.lit(k).cast("bigint"))).write.parquet(f"{out}/compared")
    compared = spark.read.parquet(f"{out}/compared")
    # one-hot vectors have a place for every category, so they are compared by the few places that are not zero
    marked = N.vector_records(encodings.pop("kmeans_onehot").select("poi_id", vector_to_array("vector").alias("vector")), "vector")
    vectors = reduce(DataFrame.unionByName, [found.select(F.lit(name).alias("run_id"), "poi_id", "vector") for name, found in encodings.items()])
    silhouettes = (silhouette_euclidean(vectors, compared, list(encodings))
                   .unionByName(silhouette_one_hot(compared.where("run_id = 'kmeans_onehot'"), marked.select("poi_id", F.col("positions").alias("items"))))
                   .unionByName(silhouette_jaccard(compared.where("run_id = 'pic'"), pois)))
    scores = (silhouettes.select("run_id", F.lit("silhouette").alias("metric"), F.col("silhouette").alias("value"))
              .unionByName(E.evaluation_table(E.contingency(compared, pois))))
    sizes = compared.groupBy("run_id").agg(F.count(F.lit(1)).alias("pois"), F.countDistinct("cluster_id").alias("clusters"))
    (scores.join(sizes, "run_id").select(F.col("run_id").alias("algorithm"), "metric", "value", "pois", "clusters")
     .write.parquet(f"{out}/comparison"))
    return spark.read.parquet(f"{out}/comparison")


def similar_areas_job(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Find and label areas where POIs of similar categories lie close together, and write them."""
    out = _out(spark, "similar_areas", out_dir)
    I.pois(spark, d).write.parquet(f"{out}/pois")
    similar_areas(spark.read.parquet(f"{out}/pois"), Q.EPS, Q.STRONG_SIMILARITY, Q.MIN_PTS).write.parquet(f"{out}/areas")
    return spark.read.parquet(f"{out}/areas")


def hotspots_job(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Rank the map cells with the highest scores in and around them, and write their outlines."""
    out = _out(spark, "hotspots", out_dir)
    hot_cells(I.delimited(spark, d), k=Q.TOP_K).write.parquet(f"{out}/cells")
    stored = spark.read.parquet(f"{out}/cells")
    cell_records(stored).write.text(f"{out}/records")
    return stored


def poi_records_job(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Flatten the base triples into one current record per POI, written as a new table version."""
    out = _lasting_out(spark, "poi_records", d, out_dir)
    write_version(poi_records(read_ntriples(I.base_lines(spark, d), keep=["loaded_at"])), f"{out}/records")
    return read_latest(spark, f"{out}/records")


def location_clustering_job(spark: SparkSession, d: str, out_dir: str | None = None,
                            eps: float = Q.EPS, min_pts: int = Q.MIN_PTS) -> DataFrame:
    """DBSCAN the POIs, write assignments and every cluster's sub-graph of triples."""
    out = _out(spark, "location_clustering", out_dir)
    D.dbscan(I.pois(spark, d), eps, min_pts).write.parquet(f"{out}/assignments")
    assigned = spark.read.parquet(f"{out}/assignments")
    terms_all = read_ntriples(read_table(spark, d, "term_lines"))
    sub = cluster_subgraph(assigned, I.base_triples(spark, d), terms_all)
    sub.write.partitionBy("cluster_id").parquet(f"{out}/subgraphs")
    # with no cluster the partitioned folder holds no file to take a schema from
    return spark.read.schema(sub.schema).parquet(f"{out}/subgraphs").select(
        F.col("cluster_id").cast("bigint"), "subject", "predicate", "object", "object_kind", "datatype", "lang")


def anonymise_job(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "anonymise", out_dir)
    anon = A.anonymise_dataset(read_ntriples(I.base_lines(spark, d)))
    anon.write.parquet(f"{out}/triples")
    stored = spark.read.parquet(f"{out}/triples")
    write_ntriples(stored, f"{out}/nt")
    return stored


def anonymise_keywords_job(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "anonymise_keywords", out_dir)
    anon = A.anonymise_keywords(read_ntriples(read_table(spark, d, "review_lines")))
    anon.write.parquet(f"{out}/triples")
    stored = spark.read.parquet(f"{out}/triples")
    write_ntriples(stored, f"{out}/nt")
    return stored


def merge_sources_job(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "merge_sources", out_dir)
    merged = A.merge_sources(read_ntriples(I.base_lines(spark, d)),
                             read_ntriples(read_table(spark, d, "review_lines")))
    merged.write.parquet(f"{out}/triples")
    stored = spark.read.parquet(f"{out}/triples")
    write_ntriples(stored, f"{out}/nt")
    return stored


def cluster_csv_export_job(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """CSV files with header clusterlabel,id,lat,long,kwds, one folder per cluster."""
    out = _out(spark, "cluster_csv", out_dir)
    rows = Q.cluster_csv_rows(spark, d)
    rows.write.parquet(f"{out}/rows")
    stored = spark.read.parquet(f"{out}/rows")
    (stored.select("cluster_id", "clusterlabel", "id", "lat", "long", "kwds")
     .write.partitionBy("cluster_id").option("header", True).csv(f"{out}/csv"))
    return stored


def clustering_evaluation_job(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Report POIs with two clusters in a run, then write the metric table."""
    out = _out(spark, "clustering_evaluation", out_dir)
    results = I.cluster_results(spark, d)
    E.assert_unique_assignment(results).write.parquet(f"{out}/offenders")
    E.evaluation_table(E.contingency(results, I.pois(spark, d))).write.parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def cluster_json_export(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "cluster_json", out_dir)
    nested = Q.cluster_json_rows(spark, d)
    nested.write.parquet(f"{out}/rows")
    stored = spark.read.parquet(f"{out}/rows")
    stored.orderBy("size", "cluster_id").write.json(f"{out}/clusters")
    X.clusters_summary(stored).write.json(f"{out}/summary")
    return stored.orderBy("size", "cluster_id")


def cluster_json_roundtrip(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Export the clusters of all runs as JSON, read them back and fail if a member moved or got lost."""
    out = _out(spark, "cluster_json_roundtrip", out_dir)
    Q.cluster_members(spark, d).write.parquet(f"{out}/members")
    members = spark.read.parquet(f"{out}/members")
    X.cluster_records(members).write.json(f"{out}/clusters")
    X.run_summaries(members).write.json(f"{out}/summary")
    stored = X.record_members(spark.read.schema(X.RECORD_SCHEMA).json(f"{out}/clusters"))
    keys = ["run_id", "cluster_id", "poi_id"]
    require_same_rows(members.select(keys), stored.select(keys), "cluster members")
    require_same_rows(spark.read.schema(X.SUMMARY_SCHEMA).json(f"{out}/summary"), X.run_summaries(stored), "cluster sizes")
    return stored


def similarity_pairs_export(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Write the Jaccard pairs as JSON records, compressed because there are so many, and read them back.

    ``similarity.stored_distances`` answers requests for any two POIs from these records.
    """
    out = _out(spark, "similarity_pairs", out_dir)
    pairs = Q.jaccard_pairs(spark, d).select(F.col("src").alias("poi1"), F.col("dst").alias("poi2"), "distance")
    pairs.write.json(f"{out}/pairs", compression="gzip")
    return spark.read.schema(pairs.schema).json(f"{out}/pairs")


def encoding_exports(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Write one-hot, word-vector and scaling encodings as JSON, one record per POI, and read them back."""
    out = _out(spark, "encodings", out_dir)
    I.pois(spark, d).select("poi_id", "categories").write.parquet(f"{out}/pois")
    pois = spark.read.parquet(f"{out}/pois")
    N.one_hot_records(pois).write.json(f"{out}/json/encoding=onehot")
    N.vector_records(N.word2vec_encoding(pois), "vector").write.json(f"{out}/json/encoding=word2vec")
    N.vector_records(N.mds_coordinates(pois), "coordinate").write.json(f"{out}/json/encoding=mds")
    return (spark.read.schema("encoding string, poi_id bigint, dims int, positions array<int>, values array<double>")
            .json(f"{out}/json").select("encoding", "poi_id", "dims", "positions", "values"))


def outlier_triples_roundtrip(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Write the outliers as N-Triples, parse the files and fail if a row changed."""
    out = _out(spark, "outlier_roundtrip", out_dir)
    Q.outliers(spark, d).write.parquet(f"{out}/outliers")
    outliers = spark.read.parquet(f"{out}/outliers").select("subject", "property", "value")
    write_outlier_triples(outliers, f"{out}/nt")
    # stored, since the comparison and the caller both read the rows
    parsed = materialise(read_ntriples(read_ntriples_files(spark, f"{out}/nt")).select(
        "subject", F.col("predicate").alias("property"), F.col("object").cast("double").alias("value")), "parsed_outliers")
    require_same_rows(outliers, parsed, "outlier triples")
    return parsed


def cluster_label_export(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "cluster_labels", out_dir)
    Q.cluster_label_rows(spark, d).write.json(f"{out}/labels")
    return spark.read.schema("run_id string, cluster_id bigint, label array<string>, poi_ids array<bigint>") \
        .json(f"{out}/labels")


def cluster_multipoint(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "cluster_multipoint", out_dir)
    recs = Q.cluster_multipoint(spark, d)
    recs.write.parquet(f"{out}/rows")
    stored = spark.read.parquet(f"{out}/rows")
    stored.select(F.col("record").alias("value")).write.text(f"{out}/records")
    return stored


def labelled_points_csv(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "labelled_points", out_dir)
    pts = Q.labelled_points(spark, d)
    pts.write.parquet(f"{out}/rows")
    stored = spark.read.parquet(f"{out}/rows")
    stored.select("x", "y", "cluster").write.csv(f"{out}/csv")
    return stored


def ntriples_ingest_stream(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Stream the base line table into a triples table and a quarantine table."""
    out = _lasting_out(spark, "ntriples_ingest", d, out_dir)
    schema = spark.read.parquet(table_path(d, "poi_lines")).schema
    lines = S.line_stream(spark, table_path(d, "poi_lines"), schema)
    for q in S.start_ntriples_ingest(lines, f"{out}/triples", f"{out}/quarantine", f"{out}/checkpoint"):
        q.awaitTermination()
    return spark.read.parquet(f"{out}/triples")


def review_rating_stream(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Stream the second-source lines into the per-POI rating state table."""
    out = _lasting_out(spark, "review_ratings", d, out_dir)
    schema = spark.read.parquet(table_path(d, "review_lines")).schema
    lines = S.line_stream(spark, table_path(d, "review_lines"), schema)
    S.start_rating_updates(lines, f"{out}/updates", f"{out}/checkpoint").awaitTermination()
    S.merge_rating_updates(spark, f"{out}/updates", f"{out}/ratings")
    return read_latest(spark, f"{out}/ratings").drop("batch_id")
