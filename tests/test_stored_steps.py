"""Steps that are computed once for several uses, and groups dealt to enough tasks."""

from placegraph.operators import pois as P
from placegraph.plans import inputs
from placegraph.vocab import DEFAULT_VOCAB as V


def test_repeated_lines_are_grouped_in_more_tasks_when_there_are_more_lines(spark, monkeypatch):
    monkeypatch.setattr(P, "LINES_PER_TASK", 10)
    lines = spark.range(100).selectExpr("id AS line_id", "concat('line ', id % 99) AS line", "timestamp_seconds(id) AS loaded_at")
    found = P.repeated_lines(lines)
    assert found.rdd.getNumPartitions() == 11
    assert [(r.line, r.copies, r.first_line_id) for r in found.collect()] == [("line 0", 2, 0)]


def test_only_lines_that_may_hold_outlier_values_are_parsed(spark, scratch):
    # made-up lines; the escape stands for the digit 5
    objects = [(V.wkt, '"POINT(16.3 48.2)"'), ("http://e/size", r'"\u0035"'), ("http://e/level", '"-1.5"^^<http://e/double>'),
               ("http://e/name", '"Bar 5"@en'), (V.contact_value, '"+43-1"'), (V.number, '"12"')]
    lines = [(i, f"<http://e/poi> <{predicate}> {value} .") for i, (predicate, value) in enumerate(objects)]
    spark.createDataFrame(lines, "line_id long, line string").write.parquet(f"{scratch}/poi_lines.parquet")
    found = {(r.line_id, r.object) for r in inputs.literal_triples(spark, scratch).collect()}
    assert found == {(0, "POINT(16.3 48.2)"), (1, "5"), (2, "-1.5")}
