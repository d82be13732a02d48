"""POI assembly from the base source, the vocabulary and the second (reviews) source.

* base source: geometry points and category term links of POIs;
* vocabulary: the words (``value@lang``) of each category term;
* second source: review-site categories and ratings per POI.

``assemble_pois`` gives the POI table (poi_id, lon, lat, categories, review). Category
terms are joined through a table with one row per term; the hot term carried by half of
all POIs is handled by the runtime-checked broadcast of that table or, beyond the
broadcast threshold, by adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from placegraph.functions.terms import id_after, to_double, wkt_lat, wkt_lon
from placegraph.vocab import DEFAULT_VOCAB, Vocabulary

#: Different lines that one task groups, about.
LINES_PER_TASK = 500_000

POI_COLUMNS = ["poi_id", "lon", "lat", "categories", "review"]


def wkt_points(triples: DataFrame, vocab: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """(line_id, poi_id, lon, lat) of each geometry literal that holds a readable point."""
    g = triples.where((F.col("predicate") == vocab.wkt) & (F.col("object_kind") == "literal"))
    return (g.select("line_id", id_after(F.col("subject"), vocab.poi_prefix, "/geometry").alias("poi_id"),
                     wkt_lon(F.col("object")).alias("lon"), wkt_lat(F.col("object")).alias("lat"))
            .where(F.col("poi_id").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull()))


def term_values(term_triples: DataFrame, vocab: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """(term_id, words): distinct ``lexical@lang`` values of each term, sorted by code point."""
    t = term_triples.where((F.col("predicate") == vocab.term_value) & (F.col("object_kind") == "literal"))
    word = F.when(F.col("lang").isNotNull(), F.concat_ws("@", "object", "lang")).otherwise(F.col("object"))
    return (t.select(id_after(F.col("subject"), vocab.term_prefix, "").alias("term_id"), word.alias("word"))
            .where(F.col("term_id").isNotNull())
            .groupBy("term_id").agg(F.array_sort(F.collect_set("word")).alias("words")))


def poi_category_links(triples: DataFrame, vocab: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """Distinct (poi_id, term_id) category links of POIs (subject without suffix)."""
    c = triples.where((F.col("predicate") == vocab.category) & (F.col("object_kind") == "uri"))
    return (c.select(id_after(F.col("subject"), vocab.poi_prefix, "").alias("poi_id"),
                     id_after(F.col("object"), vocab.term_prefix, "").alias("term_id"))
            .where(F.col("poi_id").isNotNull() & F.col("term_id").isNotNull())
            .distinct())


def poi_category_ids(triples: DataFrame, vocab: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """(poi_id, term_ids) with the distinct term ids sorted ascending."""
    return (poi_category_links(triples, vocab).groupBy("poi_id")
            .agg(F.array_sort(F.collect_list("term_id")).alias("term_ids")))


def poi_categories(triples: DataFrame, terms: DataFrame, vocab: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """(poi_id, categories) for located POIs: union of the words of their known terms."""
    links = poi_category_links(triples, vocab)
    words = terms.select("term_id", F.explode("words").alias("word"))
    located = wkt_points(triples, vocab).select("poi_id").distinct()
    cats = (links.join(words, "term_id")
            .groupBy("poi_id").agg(F.array_sort(F.collect_set("word")).alias("categories")))
    return cats.join(located, "poi_id", "left_semi")


def first_points(points: DataFrame) -> DataFrame:
    """One point per POI: the smallest (lon, lat) pair, by lon then lat."""
    return (points.groupBy("poi_id").agg(F.min(F.struct("lon", "lat")).alias("_p"))
            .select("poi_id", "_p.lon", "_p.lat"))


def pois_base(triples: DataFrame, terms: DataFrame, vocab: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """POI rows from the base source alone, review 0.0."""
    cats = poi_categories(triples, terms, vocab)
    pts = first_points(wkt_points(triples, vocab))
    return (cats.join(pts, "poi_id")
            .select("poi_id", "lon", "lat", "categories", F.lit(0.0).alias("review")))


def second_source_ratings(review_triples: DataFrame, vocab: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """(poi_id, categories, rating) for second-source POIs having both.

    Categories are the exact lexical forms, distinct and sorted; the rating is the largest
    readable, non-NaN rating (several ratings for one POI are resolved deterministically).
    """
    r = review_triples.where(F.col("object_kind") == "literal")
    is_cat = F.col("predicate") == vocab.second_category
    value = to_double(F.col("object"))
    rating = F.when((F.col("predicate") == vocab.rating) & ~F.isnan(value), value)
    agg = (r.select(id_after(F.col("subject"), vocab.poi_prefix, "").alias("poi_id"),
                    F.when(is_cat, F.col("object")).alias("cat"), rating.alias("rating"))
           .where(F.col("poi_id").isNotNull() & (F.col("cat").isNotNull() | F.col("rating").isNotNull()))
           .groupBy("poi_id")
           .agg(F.array_sort(F.collect_set("cat")).alias("categories"), F.max("rating").alias("rating")))
    return agg.where((F.size("categories") > 0) & F.col("rating").isNotNull())


def assemble_pois(base: DataFrame, second: DataFrame, mode: str = "auto") -> DataFrame:
    """The POI table from base rows and second-source rows.

    ``mode='merged'``: POIs present in both, categories united, review = rating.
    ``mode='base'``: the base rows unchanged. ``mode='auto'``: merged when the second
    source has any row, else base; decided inside the plan by a one-row flag, so the
    choice costs no extra job.
    """
    merged = (base.join(second.select("poi_id", F.col("categories").alias("_c2"), "rating"), "poi_id")
              .select("poi_id", "lon", "lat",
                      F.array_sort(F.array_union("categories", "_c2")).alias("categories"),
                      F.col("rating").alias("review")))
    if mode == "merged":
        return merged
    if mode == "base":
        return base.select(*POI_COLUMNS)
    flag = F.broadcast(second.agg((F.count(F.lit(1)) > 0).alias("_has_second")))
    joined = base.join(second.select("poi_id", F.col("categories").alias("_c2"), "rating"), "poi_id", "left")
    return (joined.crossJoin(flag)
            .where(~F.col("_has_second") | F.col("rating").isNotNull())
            .select("poi_id", "lon", "lat",
                    F.when(F.col("_has_second"), F.array_sort(F.array_union("categories", "_c2")))
                    .otherwise(F.col("categories")).alias("categories"),
                    F.when(F.col("_has_second"), F.col("rating")).otherwise(F.col("review")).alias("review")))


def bbox_filter(pois: DataFrame, lon_min: float, lon_max: float, lat_min: float, lat_max: float) -> DataFrame:
    """POIs inside an inclusive lon/lat box (a range predicate Parquet scans can push down)."""
    return pois.where(F.col("lon").between(lon_min, lon_max) & F.col("lat").between(lat_min, lat_max))


def keyword_filter(rows: DataFrame, keywords: list[str], column: str = "keywords") -> DataFrame:
    """Rows whose keyword array holds any requested keyword (exact match)."""
    wanted = F.array(*[F.lit(k) for k in keywords])
    return rows.where(F.coalesce(F.arrays_overlap(F.col(column), wanted), F.lit(False)))


def category_counts(pois: DataFrame) -> DataFrame:
    """(category, pois, share): how many POIs carry each category and their share of all POIs."""
    total = F.broadcast(pois.agg(F.count(F.lit(1)).alias("_total")))
    counts = (pois.select("poi_id", F.explode(F.array_distinct("categories")).alias("category"))
              .groupBy("category").agg(F.count(F.lit(1)).alias("pois")))
    return (counts.crossJoin(total)
            .select("category", "pois", (F.col("pois") / F.col("_total").cast("double")).alias("share")))


def rating_by_category(pois: DataFrame) -> DataFrame:
    """(category, pois, avg_review, max_review) over the POIs carrying each category."""
    return (pois.select(F.explode(F.array_distinct("categories")).alias("category"), "review")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("pois"), F.avg("review").alias("avg_review"),
                 F.max("review").alias("max_review")))


def dangling_category_terms(triples: DataFrame, terms: DataFrame, vocab: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """(term_id, pois): terms linked from POIs but missing from the vocabulary."""
    links = poi_category_links(triples, vocab)
    return (links.join(terms.select("term_id"), "term_id", "left_anti")
            .groupBy("term_id").agg(F.count(F.lit(1)).alias("pois")))


def multi_geometry_pois(points: DataFrame) -> DataFrame:
    """(poi_id, points, spread) for POIs with two or more distinct points.

    The largest L∞ distance over all pairs equals the larger of the lon and lat ranges,
    so no pairs are formed.
    """
    d = points.select("poi_id", "lon", "lat").distinct()
    return (d.groupBy("poi_id")
            .agg(F.count(F.lit(1)).alias("points"),
                 F.greatest(F.max("lon") - F.min("lon"), F.max("lat") - F.min("lat")).alias("spread"))
            .where(F.col("points") >= 2))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Exact repeated line texts with copies, first line id and first/last load time.

    Nearly all lines differ, so grouping holds them all in memory; they are dealt to as many tasks
    as keep each task's part small.
    """
    known = lines.where(F.col("line").isNotNull())
    return (known.repartition(known.count() // LINES_PER_TASK + 1, "line")
            .groupBy("line")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"),
                 F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))
            .where(F.col("copies") > 1))


def source_coordinate_mismatch(delimited: DataFrame, points: DataFrame, tol: float = 0.001) -> DataFrame:
    """Delimited rows whose point differs from a base point of the same POI by more than tol (L∞)."""
    j = (delimited.select("poi_id", F.col("lon").alias("lon_csv"), F.col("lat").alias("lat_csv"))
         .join(points.select("poi_id", "lon", "lat"), "poi_id"))
    d = F.greatest(F.abs(F.col("lon_csv") - F.col("lon")), F.abs(F.col("lat_csv") - F.col("lat")))
    return (j.select("poi_id", "lon_csv", "lat_csv", "lon", "lat", d.alias("d"))
            .where(F.col("d") > tol).distinct())


def source_coverage(base_triples: DataFrame, review_triples: DataFrame, delimited: DataFrame,
                    vocab: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """(in_base, in_second, in_csv, pois): POI counts per combination of sources."""
    def ids(df: DataFrame, flag: str) -> DataFrame:
        return (df.select(id_after(F.col("subject"), vocab.poi_prefix, None).alias("poi_id"))
                .where(F.col("poi_id").isNotNull()).distinct().withColumn(flag, F.lit(True)))
    csv = delimited.select("poi_id").distinct().withColumn("in_csv", F.lit(True))
    allp = ids(base_triples, "in_base").join(ids(review_triples, "in_second"), "poi_id", "full") \
        .join(csv, "poi_id", "full")
    return (allp.select(*[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("in_base", "in_second", "in_csv")])
            .groupBy("in_base", "in_second", "in_csv").agg(F.count(F.lit(1)).alias("pois")))
