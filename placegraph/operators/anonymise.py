"""Reproducible anonymisation of POI datasets, as one projection over the triples.

Base dataset: namespace rewritten in subjects, predicates and IRI objects; accuracy
triples dropped; points jittered by d·1e-6 degrees (d in 0..8 per subject); integer
postcodes shifted by 0..9999 per subject; phone numbers masked; names and category words
shifted by three code points. Second source: every literal masked the same way except
rating, review count and sentiment. No filter-and-union passes: each row is rewritten
once by a ``CASE`` on its predicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from placegraph.functions.masking import mask_phone, shift_text, subject_offset
from placegraph.functions.terms import WKT_POINT, wkt_lat, wkt_lon
from placegraph.sources.ntriples import TRIPLE_COLUMNS
from placegraph.vocab import DEFAULT_VOCAB, Vocabulary

JITTER_SEED = 101
POSTCODE_SEED = 202


def _rename(c: F.Column, vocab: Vocabulary) -> F.Column:
    return F.replace(c, F.lit(vocab.base), F.lit(vocab.anon_base))


def _namespaced(triples: DataFrame, vocab: Vocabulary) -> dict[str, F.Column]:
    return {
        "subject": _rename(F.col("subject"), vocab),
        "predicate": _rename(F.col("predicate"), vocab),
        "iri_object": F.when(F.col("object_kind") == "uri", _rename(F.col("object"), vocab))
        .otherwise(F.col("object")),
    }


def _plain(x: F.Column) -> F.Column:
    """A double as text without an exponent, which point literals don't allow."""
    text = x.cast("string")
    return F.when(text.contains("E"), F.rtrim(F.call_function("format_number", x, F.lit("0.00000000000000000000")), F.lit("0"))).otherwise(text)


def jitter_point(obj: F.Column, subject: F.Column, seed: int = JITTER_SEED) -> F.Column:
    """WKT literal with both coordinates moved by d·1e-6, d fixed by the subject; unreadable points kept."""
    d = subject_offset(subject, 9, seed).cast("double") * F.lit(1e-6)
    lon, lat = wkt_lon(obj), wkt_lat(obj)
    prefix = F.regexp_extract(obj, r"^\s*(<[^>]*>\s*)?", 0)
    moved = F.concat(prefix, F.lit("POINT("), _plain(lon + d), F.lit(" "), _plain(lat + d),
                     F.lit(")"))
    return F.when(lon.isNotNull() & lat.isNotNull() & obj.rlike(WKT_POINT), moved).otherwise(obj)


def shift_postcode(obj: F.Column, subject: F.Column, seed: int = POSTCODE_SEED) -> F.Column:
    """Integer postcodes plus 0..9999 fixed by the subject; other forms unchanged."""
    is_int = obj.rlike(r"^[+-]?[0-9]+$")
    shifted = (obj.try_cast("bigint") + subject_offset(subject, 10000, seed)).cast("string")
    return F.when(is_int & shifted.isNotNull(), shifted).otherwise(obj)


def anonymise_dataset(triples: DataFrame, vocab: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """Rewritten base triples (line_id and triple columns); accuracy rows removed."""
    ns = _namespaced(triples, vocab)
    p, o, s = F.col("predicate"), F.col("object"), F.col("subject")
    lit = F.col("object_kind") == "literal"
    obj = (F.when(lit & (p == vocab.wkt), jitter_point(o, s))
           .when(lit & (p == vocab.post_code), shift_postcode(o, s))
           .when(lit & (p == vocab.contact_value) & o.contains("+"), mask_phone(o))
           .when(lit & p.isin(vocab.name_value, vocab.term_value), shift_text(o))
           .otherwise(ns["iri_object"]))
    return (triples.where(p != vocab.accuracy_value)
            .select("line_id", ns["subject"].alias("subject"), ns["predicate"].alias("predicate"),
                    obj.alias("object"), "object_kind", "datatype", "lang"))


def anonymise_keywords(triples: DataFrame, vocab: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """Second-source triples with every literal masked except rating, review count and sentiment."""
    ns = _namespaced(triples, vocab)
    keep = [vocab.base + name for name in vocab.keyword_passthrough]
    lit = F.col("object_kind") == "literal"
    obj = (F.when(lit & F.col("predicate").isin(keep), F.col("object"))
           .when(lit, shift_text(F.col("object")))
           .otherwise(ns["iri_object"]))
    return triples.select("line_id", ns["subject"].alias("subject"), ns["predicate"].alias("predicate"),
                          obj.alias("object"), "object_kind", "datatype", "lang")


def merge_sources(base: DataFrame, second: DataFrame, vocab: Vocabulary = DEFAULT_VOCAB,
                  keep_datatype: bool = False) -> DataFrame:
    """Bag union of all base triples and the second source's category and rating triples.

    Tagged by ``source`` ('base' or 'second'); datatypes dropped unless ``keep_datatype``.
    """
    sec = second.where(F.col("predicate").isin(vocab.second_category, vocab.rating))
    both = (base.select(F.lit("base").alias("source"), *TRIPLE_COLUMNS)
            .unionByName(sec.select(F.lit("second").alias("source"), *TRIPLE_COLUMNS)))
    if not keep_datatype:
        both = both.withColumn("datatype", F.lit(None).cast("string"))
    return both
