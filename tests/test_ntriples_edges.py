"""Edge cases of the one-pass N-Triples parse, on made-up lines."""

from pyspark.sql import functions as F

from placegraph.sources.ntriples import ntriples_rejects, read_ntriples

B = "http://example.org/"
ESCAPED = "\\u00E9" * 5000

LINES = [
    (1, f'<{B}s> <{B}p> "a\u0001b" .'),
    (2, f'\u0001<{B}s> <{B}p> <{B}o> .'),
    (3, f'<{B}s> <{B}p> "x"^^<> .'),
    (4, f'<{B}s> <{B}p> "{ESCAPED}"@fr .'),
    (5, f'<{B}s> <{B}p> "ends with quote \\"" .'),
    (6, f'<{B}s> <{B}p> "dangling \\" .'),
    (7, f'<{B}s> <{B}p> "untagged" .'),
    (8, f'<{B}s>\t<{B}p>   "spaced"@en   .\t# note'),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "line_id bigint, line string").withColumn("source_file", F.lit("f.nt"))


def test_edge_lines(spark):
    rows = {r.line_id: r for r in read_ntriples(_lines(spark)).collect()}
    assert sorted(rows) == [1, 3, 4, 5, 7, 8]
    assert rows[1].object == "a\u0001b"
    assert rows[3].datatype == "" and rows[3].lang is None and rows[3].object == "x"
    assert rows[4].object == "é" * 5000 and rows[4].lang == "fr"
    assert rows[5].object == 'ends with quote "'
    assert rows[7].datatype is None and rows[7].lang is None
    assert rows[8].object == "spaced" and rows[8].lang == "en"


def test_edge_rejects(spark):
    rej = {r.line_id: r.reason for r in ntriples_rejects(_lines(spark)).collect()}
    assert rej == {2: "syntax", 6: "syntax"}


def test_quotes_separators_and_undecodable_escapes(spark):
    """Made-up lines: each is one valid triple, and no escape stops the job."""
    objects = [r'"He said \"hi\". #tag"', '"a b\u0085c"', r'"lone \uD83D end"', r'"beyond \UFFFFFFFF"',
               r'"x\"^^<y>"', r'"back\\"@en', r'"12"^^<http://example.org/int>']
    rows = [(i, f"<s> <p> {o} .") for i, o in enumerate(objects)]
    lines = spark.createDataFrame(rows, "line_id long, line string")
    got = {r["line_id"]: (r["object"], r["datatype"], r["lang"]) for r in read_ntriples(lines).collect()}
    assert got == {0: ('He said "hi". #tag', None, None), 1: ("a b\u0085c", None, None), 2: (r"lone \uD83D end", None, None),
                   3: (r"beyond \UFFFFFFFF", None, None), 4: ('x"^^<y>', None, None), 5: ("back\\", None, "en"),
                   6: ("12", "http://example.org/int", None)}
