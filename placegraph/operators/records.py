"""One current record per POI from its triples, with later deliveries correcting earlier ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from placegraph.functions.terms import id_after, wkt_lat, wkt_lon
from placegraph.vocab import DEFAULT_VOCAB, Vocabulary

# record columns and the local names under ``def#`` that fill them
FIELDS = {
    "name": "nameValue",
    "postcode": "postCode",
    "street": "streetName",
    "house_number": "number",
    "phone": "contactValue",
    "brand": "brandValue",
    "opening_hours": "openingHours",
}


def poi_records(triples: DataFrame, vocab: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """One row per POI: the fields above, lon, lat, term_ids and updated_at.

    ``triples`` carry ``loaded_at``. Of several values for a field, the one loaded last wins,
    then the one with the largest ``line_id``. Geometries that cannot be read never replace a
    readable one. Fields without a value are null. One aggregation, combined before the shuffle.
    """
    predicate, obj = F.col("predicate"), F.col("object")
    literal = F.col("object_kind") == "literal"

    def latest(given: Column, *values: Column) -> Column:
        return F.max(F.when(given, F.struct("loaded_at", "line_id", *values)))

    own = id_after(F.col("subject"), vocab.poi_prefix, "").isNotNull()
    term = F.when(own & (predicate == vocab.category) & (F.col("object_kind") == "uri"), id_after(obj, vocab.term_prefix, ""))
    at_geometry = literal & (predicate == vocab.wkt) & id_after(F.col("subject"), vocab.poi_prefix, "/geometry").isNotNull()
    rows = (triples.select("*", id_after(F.col("subject"), vocab.poi_prefix, None).alias("poi_id"), term.alias("term"),
                           F.when(at_geometry, wkt_lon(obj)).alias("lon"), F.when(at_geometry, wkt_lat(obj)).alias("lat"))
            .where(F.col("poi_id").isNotNull()))
    found = rows.groupBy("poi_id").agg(
        *[latest(literal & (predicate == vocab.ns_def + local), obj.alias("value")).alias(name) for name, local in FIELDS.items()],
        latest(F.col("lon").isNotNull() & F.col("lat").isNotNull(), F.col("lon"), F.col("lat")).alias("point"),
        F.array_sort(F.collect_set("term")).alias("term_ids"), F.max("loaded_at").alias("updated_at"))
    return found.select("poi_id", *[F.col(f"{name}.value").alias(name) for name in FIELDS], "point.lon", "point.lat",
                        F.when(F.size("term_ids") > 0, F.col("term_ids")).alias("term_ids"), "updated_at")
