"""Inputs every query starts from: parsed line tables and the assembled POI table.

Each reader only parses the lines its predicates can match (a cheap text filter runs
before the N-Triples pattern), so a query touching two predicates does not parse the
whole base source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from placegraph.operators import pois as P
from placegraph.sources.delimited import read_delimited_pois
from placegraph.sources.ntriples import read_ntriples
from placegraph.sources.tables import read_table
from placegraph.vocab import DEFAULT_VOCAB, Vocabulary


def base_lines(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "poi_lines")


def base_triples(spark: SparkSession, d: str, predicates=None) -> DataFrame:
    return read_ntriples(base_lines(spark, d), predicates)


def literal_triples(spark: SparkSession, d: str, vocab: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """Base triples whose literal may hold a number or a point that outliers are sought in, and few more.

    Other lines are not parsed: those whose literals all have letters, and house and phone numbers.
    """
    line = F.col("line")
    # an escape may stand for a digit
    number = line.rlike(r'"[^"\p{L}]*[0-9.+-][^"\p{L}]*"') | (line.contains('"') & line.contains("\\"))
    left_out = line.rlike(rf"^\s*(?:<[^>]*>|_:\S+)[ \t]+<(?:\Q{vocab.number}\E|\Q{vocab.contact_value}\E)>")
    return read_ntriples(base_lines(spark, d).where((number & ~left_out) | line.contains(f"<{vocab.wkt}>")))


def term_triples(spark: SparkSession, d: str, vocab: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    return read_ntriples(read_table(spark, d, "term_lines"), [vocab.term_value])


def review_triples(spark: SparkSession, d: str, predicates=None) -> DataFrame:
    return read_ntriples(read_table(spark, d, "review_lines"), predicates)


def delimited(spark: SparkSession, d: str) -> DataFrame:
    return read_delimited_pois(read_table(spark, d, "poi_csv"))


def terms(spark: SparkSession, d: str, vocab: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    return P.term_values(term_triples(spark, d, vocab), vocab)


def points(spark: SparkSession, d: str, vocab: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    return P.wkt_points(base_triples(spark, d, [vocab.wkt]), vocab)


def base_pois(spark: SparkSession, d: str, vocab: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    t = base_triples(spark, d, [vocab.wkt, vocab.category])
    return P.pois_base(t, terms(spark, d, vocab), vocab)


def second_ratings(spark: SparkSession, d: str, vocab: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    return P.second_source_ratings(review_triples(spark, d, [vocab.second_category, vocab.rating]), vocab)


def pois(spark: SparkSession, d: str, vocab: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """The assembled POI table (base and second source merged)."""
    return P.assemble_pois(base_pois(spark, d, vocab), second_ratings(spark, d, vocab))


def cluster_results(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "cluster_results")


def poi_vectors(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "poi_vectors")
