"""Numeric and coordinate outliers per property (interquartile-range fences).

A literal is numeric when its lexical form has one of ``0-9 . + -`` and no letter; its
value is the form read as a double. Per property the first and third quartiles follow the
n+1 position rule, and a value is an outlier when it lies strictly outside
``[q1 - 2.5·iqr, q3 + 2.5·iqr]``. Points are checked the same way, latitudes and
longitudes of all geometry literals forming two properties ``<asWKT>/lat`` and
``<asWKT>/long``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from placegraph.functions.terms import id_after, is_numeric_form, to_double, wkt_lat, wkt_lon
from placegraph.operators.quantiles import approx_quartiles, iqr_fences, n_plus_1_quartiles
from placegraph.sinks.writers import materialise
from placegraph.vocab import DEFAULT_VOCAB, Vocabulary

FENCE_FACTOR = 2.5


def numeric_literals(triples: DataFrame, vocab: Vocabulary = DEFAULT_VOCAB,
                     legacy_strip_sign: bool = False) -> DataFrame:
    """(line_id, subject, predicate, value) for literals that pass the numeric test.

    Untagged literals only; geometry, house-number and phone predicates are excluded.
    Forms that pass the test but do not read as a number (``12/3``, ``(7)``,
    ``2018-01-01``) are dropped. ``legacy_strip_sign`` removes ``+ - ( )`` before reading,
    as a phone-number cleaner would (``-5`` then reads as 5).
    """
    excluded = [vocab.wkt, vocab.number, vocab.contact_value]
    lit = triples.where((F.col("object_kind") == "literal") & F.col("lang").isNull()
                        & ~F.col("predicate").isin(excluded) & is_numeric_form(F.col("object")))
    text = F.col("object")
    if legacy_strip_sign:
        text = F.regexp_replace(text, r"[+\-()]", "")
    return (lit.select("line_id", "subject", "predicate", to_double(text).alias("value"))
            .where(F.col("value").isNotNull()))


def property_quartiles(values: DataFrame, key: str = "predicate", factor: float = FENCE_FACTOR) -> DataFrame:
    """(property, n, q1, q3, iqr, lower, upper) per property of a (key, value, line_id) frame."""
    q = n_plus_1_quartiles(values.select(F.col(key).alias("property"), "value", "line_id"),
                           key="property", value="value", tiebreak="line_id")
    return iqr_fences(q, factor)


def approx_property_quartiles(values: DataFrame, key: str = "predicate", accuracy: int = 10000) -> DataFrame:
    """(property, n, q1, q3) from mergeable sketches; rank error at most n/accuracy."""
    return approx_quartiles(values.select(F.col(key).alias("property"), "value"),
                            key="property", value="value", accuracy=accuracy)


def fence_outliers(values: DataFrame, fences: DataFrame, key: str = "predicate") -> DataFrame:
    """Rows of ``values`` strictly outside their property's fences: (subject, property, value)."""
    f = fences.select(F.col("property").alias(key), "lower", "upper")
    return (values.join(f, key)
            .where((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
            .select("subject", F.col(key).alias("property"), "value"))


def _outside_fences(values: DataFrame, factor: float) -> DataFrame:
    """Outliers of (line_id, subject, predicate, value) rows; these are stored, since counts, ranks and fences each read them."""
    stored = materialise(values, "property_values")
    return fence_outliers(stored, materialise(property_quartiles(stored, factor=factor), "property_fences"))


def numeric_outliers(triples: DataFrame, vocab: Vocabulary = DEFAULT_VOCAB,
                     factor: float = FENCE_FACTOR) -> DataFrame:
    return _outside_fences(numeric_literals(triples, vocab), factor)


def coordinate_values(triples: DataFrame, vocab: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """Each geometry point as two rows (line_id, subject, predicate '<wkt>/lat' or '<wkt>/long', value)."""
    pts = (triples.where((F.col("predicate") == vocab.wkt) & (F.col("object_kind") == "literal"))
           .select("line_id", "subject", wkt_lon(F.col("object")).alias("lon"),
                   wkt_lat(F.col("object")).alias("lat"))
           .where(F.col("lon").isNotNull() & F.col("lat").isNotNull()))
    return pts.select("line_id", "subject", F.explode(F.array(
        F.struct(F.lit(vocab.wkt + "/lat").alias("predicate"), F.col("lat").alias("value")),
        F.struct(F.lit(vocab.wkt + "/long").alias("predicate"), F.col("lon").alias("value")),
    )).alias("_kv")).select("line_id", "subject", "_kv.predicate", "_kv.value")


def coordinate_outliers(triples: DataFrame, vocab: Vocabulary = DEFAULT_VOCAB,
                        factor: float = FENCE_FACTOR) -> DataFrame:
    return _outside_fences(coordinate_values(triples, vocab), factor)


def all_outliers(triples: DataFrame, vocab: Vocabulary = DEFAULT_VOCAB, factor: float = FENCE_FACTOR) -> DataFrame:
    """Numeric and coordinate outliers in one frame (subject, property, value).

    Both kinds share one quartile computation: the property names cannot collide, since
    geometry predicates are excluded from the numeric values. The triples are parsed once for both.
    """
    literals = materialise(triples.where((F.col("object_kind") == "literal") & ((F.col("predicate") == vocab.wkt) | is_numeric_form(F.col("object"))))
                           .select("line_id", "subject", "predicate", "object", "object_kind", "lang"), "value_literals")
    return _outside_fences(numeric_literals(literals, vocab).unionByName(coordinate_values(literals, vocab)), factor)


def outlier_pois(outliers: DataFrame, vocab: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """Per POI: number of outlier rows and the sorted distinct properties involved."""
    return (outliers.withColumn("poi_id", id_after(F.col("subject"), vocab.poi_prefix, None))
            .where(F.col("poi_id").isNotNull())
            .groupBy("poi_id")
            .agg(F.count(F.lit(1)).alias("n_outliers"),
                 F.array_sort(F.collect_set("property")).alias("properties")))
