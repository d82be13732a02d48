"""N-Triples parsing on made-up lines, including malformed ones."""

from pyspark.sql import functions as F

from placegraph.sources.ntriples import ntriples_rejects, read_ntriples, to_ntriples_line

B = "http://example.org/"
LONG = "x" * 20000

LINES = [
    (1, f'<{B}id/poi/1> <{B}def#category> <{B}id/term/5> .'),
    (2, f'<{B}id/poi/1/name> <{B}def#nameValue> "Caf\\u00E9 \\"Eck\\""@de-AT .'),
    (3, f'<{B}id/poi/1/address> <{B}def#number> "41"^^<http://www.w3.org/2001/XMLSchema#integer> .'),
    (4, f'_:b1\t<{B}p>\t_:b2 . # trailing comment'),
    (5, f'<{B}s> <{B}p> "tab\\there\\\\ \\uD83D\\uDE00 \\U0001F600" .\r'),
    (6, ''),
    (7, '   # just a comment'),
    (8, None),
    (9, f'<{B}id/poi/1> <{B}def#nameValue> unquoted name .'),
    (10, f'<{B}id/poi/1> <http://exa'),
    (11, f'<{B}s> <{B}p> "{LONG}" .'),
    (12, f'<{B}s> <{B}p> "bad " quote" .'),
    (13, f'  <{B}s> <{B}p> "plain" .  '),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "line_id bigint, line string").withColumn("source_file", F.lit("f.nt"))


def test_valid_lines_are_parsed(spark):
    rows = {r.line_id: r for r in read_ntriples(_lines(spark)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 11, 13]
    assert rows[1].object == f"{B}id/term/5" and rows[1].object_kind == "uri"
    assert rows[2].object == 'Café "Eck"' and rows[2].lang == "de-AT" and rows[2].datatype is None
    assert rows[3].object == "41" and rows[3].datatype.endswith("#integer")
    assert rows[4].subject == "_:b1" and rows[4].object == "_:b2" and rows[4].object_kind == "bnode"
    assert rows[5].object == "tab\there\\ \U0001F600 \U0001F600"
    assert rows[11].object == LONG
    assert rows[13].object == "plain"


def test_rejects_are_null_or_syntax(spark):
    rej = {r.line_id: r.reason for r in ntriples_rejects(_lines(spark)).collect()}
    assert rej == {8: "null", 9: "syntax", 10: "syntax", 12: "syntax"}


def test_write_then_read_round_trip(spark):
    t = read_ntriples(_lines(spark))
    lines = t.select("line_id", to_ntriples_line(F.col("subject"), F.col("predicate"), F.col("object"),
                                                  F.col("object_kind"), F.col("datatype"), F.col("lang")).alias("line"))
    back = read_ntriples(lines)
    cols = ["line_id", "subject", "predicate", "object", "object_kind", "datatype", "lang"]
    assert sorted(back.select(cols).collect()) == sorted(t.select(cols).collect())


def test_predicate_prefilter_keeps_same_rows(spark):
    p = f"{B}def#nameValue"
    full = read_ntriples(_lines(spark)).where(F.col("predicate") == p)
    assert sorted(read_ntriples(_lines(spark), [p]).collect()) == sorted(full.collect())
