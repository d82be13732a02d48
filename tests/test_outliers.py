"""Numeric and coordinate outliers of made-up triples, found together."""

from placegraph.operators.outliers import all_outliers, coordinate_outliers, numeric_outliers
from placegraph.vocab import DEFAULT_VOCAB as V


def test_both_kinds_are_found_together(spark):
    size = "http://example.org/def#size"
    rows = [(f"s{i}", size, str(i), None) for i in range(20)] + [("far", size, "1000", None), ("tagged", size, "9999", "en"), ("word", size, "12 a", None)]
    rows += [(f"p{i}", V.wkt, f"POINT(16.{i} 48.{i})", None) for i in range(10, 30)] + [("swapped", V.wkt, "POINT(48.2 16.3)", None)]
    triples = spark.createDataFrame([(n, s, p, o, "literal", lang) for n, (s, p, o, lang) in enumerate(rows)],
                                    "line_id bigint, subject string, predicate string, object string, object_kind string, lang string")
    found = {tuple(r) for r in all_outliers(triples).collect()}
    assert found == {("far", size, 1000.0), ("swapped", V.wkt + "/long", 48.2), ("swapped", V.wkt + "/lat", 16.3)}
    assert found == {tuple(r) for kind in (numeric_outliers, coordinate_outliers) for r in kind(triples).collect()}
    # counts, ranks and fences read stored values, not the triples again
    assert all("/property_" in file for file in all_outliers(triples).inputFiles())
    assert all_outliers(triples).inputFiles()
