"""Named queries: each takes (spark, tables_dir) and returns a lazy DataFrame.

``tables_dir`` is a folder holding the dataset's Parquet tables (see
:mod:`placegraph.sources.tables`). Parameters a query fixes (box, keywords, eps, runs)
are module constants, and the operators they call accept others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from placegraph.operators import evaluate as E
from placegraph.operators import outliers as O
from placegraph.operators import pois as P
from placegraph.operators.graph import connected_components as _components
from placegraph.operators.hotspots import hot_cell_changes as _hot_changes
from placegraph.plans import inputs as I
from placegraph.sinks.writers import materialise
from placegraph.sources.delimited import delimited_rejects
from placegraph.sources.delimited import read_delimited_pois as _read_delimited
from placegraph.sources.ntriples import ntriples_rejects as _rejects
from placegraph.sources.ntriples import read_ntriples as _read_nt
from placegraph.sources.tables import read_table
from placegraph.vocab import DEFAULT_VOCAB as V

BOX = dict(lon_min=16.30, lon_max=16.46, lat_min=48.15, lat_max=48.27)
KEYWORDS = ["restaurant", "cafe", "pharmacy"]
EPS = 0.01
MIN_PTS = 2
STRONG_SIMILARITY = 0.5
MDS_RUN = "km-mds-0426"
W2V_RUN = "km-w2v-0426"
JSON_RUN = "pic-0426"
CSV_RUN = "km-onehot-0426"
SUBGRAPH_RUN = "dbscan-0426"
MISMATCH_TOL = 0.001
TOP_K = 50


# -- parsing ---------------------------------------------------------------------------

def read_ntriples(spark: SparkSession, d: str) -> DataFrame:
    return _read_nt(I.base_lines(spark, d))


def ntriples_rejects(spark: SparkSession, d: str) -> DataFrame:
    return _rejects(I.base_lines(spark, d))


def read_delimited_pois(spark: SparkSession, d: str) -> DataFrame:
    return I.delimited(spark, d)


def delimited_quarantine(spark: SparkSession, d: str) -> DataFrame:
    return delimited_rejects(read_table(spark, d, "poi_csv"))


# -- outliers --------------------------------------------------------------------------

def _numeric_triples(spark, d):
    return I.base_triples(spark, d)


def numeric_literals(spark: SparkSession, d: str) -> DataFrame:
    return O.numeric_literals(_numeric_triples(spark, d))


def property_quartiles(spark: SparkSession, d: str) -> DataFrame:
    return O.property_quartiles(numeric_literals(spark, d))


def approx_property_quartiles(spark: SparkSession, d: str) -> DataFrame:
    return O.approx_property_quartiles(numeric_literals(spark, d))


def numeric_outliers(spark: SparkSession, d: str) -> DataFrame:
    return O.numeric_outliers(_numeric_triples(spark, d))


def coordinate_outliers(spark: SparkSession, d: str) -> DataFrame:
    return O.coordinate_outliers(I.base_triples(spark, d, [V.wkt]))


def outliers(spark: SparkSession, d: str) -> DataFrame:
    return O.all_outliers(I.literal_triples(spark, d))


def outlier_pois(spark: SparkSession, d: str) -> DataFrame:
    return O.outlier_pois(outliers(spark, d))


# -- POI assembly ----------------------------------------------------------------------

def wkt_points(spark: SparkSession, d: str) -> DataFrame:
    return I.points(spark, d)


def term_values(spark: SparkSession, d: str) -> DataFrame:
    return I.terms(spark, d)


def poi_category_ids(spark: SparkSession, d: str) -> DataFrame:
    return P.poi_category_ids(I.base_triples(spark, d, [V.category]))


def poi_categories(spark: SparkSession, d: str) -> DataFrame:
    return P.poi_categories(I.base_triples(spark, d, [V.wkt, V.category]), I.terms(spark, d))


def pois_base(spark: SparkSession, d: str) -> DataFrame:
    return I.base_pois(spark, d)


def second_source_ratings(spark: SparkSession, d: str) -> DataFrame:
    return I.second_ratings(spark, d)


def pois(spark: SparkSession, d: str) -> DataFrame:
    return I.pois(spark, d)


def bbox_filter(spark: SparkSession, d: str) -> DataFrame:
    return P.bbox_filter(I.pois(spark, d), **BOX)


def keyword_filter(spark: SparkSession, d: str) -> DataFrame:
    return P.keyword_filter(I.delimited(spark, d), KEYWORDS)


def category_counts(spark: SparkSession, d: str) -> DataFrame:
    return P.category_counts(I.pois(spark, d))


def rating_by_category(spark: SparkSession, d: str) -> DataFrame:
    return P.rating_by_category(I.pois(spark, d))


def dangling_category_terms(spark: SparkSession, d: str) -> DataFrame:
    return P.dangling_category_terms(I.base_triples(spark, d, [V.category]), I.terms(spark, d))


def repeated_lines(spark: SparkSession, d: str) -> DataFrame:
    return P.repeated_lines(I.base_lines(spark, d))


def multi_geometry_pois(spark: SparkSession, d: str) -> DataFrame:
    return P.multi_geometry_pois(I.points(spark, d))


def source_coordinate_mismatch(spark: SparkSession, d: str) -> DataFrame:
    return P.source_coordinate_mismatch(I.delimited(spark, d), I.points(spark, d), MISMATCH_TOL)


def source_coverage(spark: SparkSession, d: str) -> DataFrame:
    return P.source_coverage(I.base_triples(spark, d), I.review_triples(spark, d), I.delimited(spark, d))


def dataset_profile(spark: SparkSession, d: str) -> DataFrame:
    """One row of input counts; the base lines are parsed once for lines/triples/rejects."""
    from placegraph.sources.ntriples import parse_lines
    parsed = parse_lines(I.base_lines(spark, d))
    counts = parsed.agg(F.count(F.lit(1)).alias("lines"),
                        F.count(F.when(F.col("_status") == "valid", 1)).alias("triples"),
                        F.count(F.when(F.col("_status").isin("null", "syntax"), 1)).alias("rejects"))
    one = lambda df, name: df.agg(F.count(F.lit(1)).alias(name))
    with_point = one(I.points(spark, d).select("poi_id").distinct(), "pois_with_point")
    with_cat = one(poi_category_ids(spark, d), "pois_with_category")
    n_terms = one(I.terms(spark, d), "terms")
    rv = I.review_triples(spark, d, [V.rating, V.second_category])
    from placegraph.functions.terms import id_after
    second = one(rv.select(id_after(F.col("subject"), V.poi_prefix, "").alias("p"))
                 .where(F.col("p").isNotNull()).distinct(), "second_source_pois")
    assembled = one(I.pois(spark, d), "assembled")
    out = counts
    for part in (with_point, with_cat, n_terms, second, assembled):
        out = out.crossJoin(part)
    return out.select(*[F.col(c).cast("bigint") for c in
                        ["lines", "triples", "rejects", "pois_with_point", "pois_with_category", "terms",
                         "second_source_pois", "assembled"]])


# -- similarity ------------------------------------------------------------------------


def one_hot_long(spark: SparkSession, d: str) -> DataFrame:
    return (I.pois(spark, d).select("poi_id", F.explode(F.array_distinct("categories")).alias("category"))
            .select("poi_id", "category", F.lit(1).alias("value")))


# -- location clustering ---------------------------------------------------------------


def mds_points(spark: SparkSession, d: str) -> DataFrame:
    v = I.poi_vectors(spark, d)
    return (v.where((F.col("run_id") == MDS_RUN) & F.col("vector").isNotNull() & (F.size("vector") == 2)
                    & ~F.exists("vector", lambda x: F.isnan(x) | x.isNull()))
            .select("poi_id", F.col("vector")[0].alias("lon"), F.col("vector")[1].alias("lat"))
            .dropDuplicates(["poi_id"]))


# -- stored clusterings ----------------------------------------------------------------

def cluster_sizes(spark: SparkSession, d: str) -> DataFrame:
    return E.cluster_sizes(I.cluster_results(spark, d))


def cluster_members(spark: SparkSession, d: str) -> DataFrame:
    return E.cluster_members(I.cluster_results(spark, d), I.pois(spark, d))


def assert_unique_assignment(spark: SparkSession, d: str) -> DataFrame:
    return E.assert_unique_assignment(I.cluster_results(spark, d))


def contingency(spark: SparkSession, d: str) -> DataFrame:
    return E.contingency(I.cluster_results(spark, d), I.pois(spark, d))


def purity(spark: SparkSession, d: str) -> DataFrame:
    return E.purity(contingency(spark, d))


def nmi(spark: SparkSession, d: str) -> DataFrame:
    return E.nmi(contingency(spark, d))


def rand_index(spark: SparkSession, d: str) -> DataFrame:
    return E.rand_index(contingency(spark, d))


def rand_index_notebook(spark: SparkSession, d: str) -> DataFrame:
    return E.rand_index_notebook(contingency(spark, d))


def f_measure(spark: SparkSession, d: str) -> DataFrame:
    return E.f_measure(rand_index(spark, d))


def clustering_scores(spark: SparkSession, d: str) -> DataFrame:
    return E.evaluation_table(contingency(spark, d))


def run_agreement(spark: SparkSession, d: str) -> DataFrame:
    return E.run_agreement(I.cluster_results(spark, d))


def labelled_points(spark: SparkSession, d: str) -> DataFrame:
    return E.labelled_points(I.poi_vectors(spark, d), I.cluster_results(spark, d), MDS_RUN)


def cluster_extents(spark: SparkSession, d: str) -> DataFrame:
    return E.cluster_extents(labelled_points(spark, d), MDS_RUN)


def hot_cell_changes(spark: SparkSession, d: str) -> DataFrame:
    """Where demand moved between two deliveries of the delimited export."""
    later = _read_delimited(read_table(spark, d, "poi_csv_next"))
    return _hot_changes(I.delimited(spark, d), later, k=TOP_K)


# -- encodings and clusterings ------------------------------------------------------------

def word2vec_encoding(spark: SparkSession, d: str) -> DataFrame:
    from placegraph.operators.encode import word2vec_encoding as w2v
    return w2v(I.pois(spark, d))


def mds_coordinates(spark: SparkSession, d: str) -> DataFrame:
    from placegraph.operators.encode import mds_coordinates as mds
    return mds(I.pois(spark, d))
