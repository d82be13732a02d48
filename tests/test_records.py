"""Current POI records: which of several deliveries wins."""

from datetime import datetime

from placegraph.operators.records import poi_records
from placegraph.sources.ntriples import read_ntriples

POI = "<http://example.org/id/poi/7"
DEF = "http://example.org/def#"
WKT = "<http://www.opengis.net/ont/geosparql#asWKT>"


def test_latest_readable_value_wins(spark):
    lines = [
        (1, f'{POI}/name> <{DEF}nameValue> "Old"@en .', 1),
        (2, f'{POI}/name> <{DEF}nameValue> " New "@de .', 3),
        (3, f'{POI}/name> <{DEF}nameValue> "Late line, early load" .', 2),
        (4, f'{POI}/geometry> {WKT} "POINT(16.1 48.1)" .', 1),
        (5, f'{POI}/geometry> {WKT} "POINT(16.2 48.2)" .', 1),
        (6, f'{POI}/geometry> {WKT} "POINT EMPTY" .', 4),
        (7, f"{POI}> <{DEF}category> <http://example.org/id/term/12> .", 1),
        (8, f"{POI}> <{DEF}category> <http://example.org/id/term/3> .", 1),
        (9, f"<http://example.org/id/poi/8> <{DEF}other> <http://example.org/x> .", 5),
        (10, f'<http://example.org/id/term/3> <{DEF}nameValue> "No POI" .', 5),
    ]
    table = spark.createDataFrame([(i, text, datetime(2026, 3, day)) for i, text, day in lines], "line_id bigint, line string, loaded_at timestamp")
    found = {r.poi_id: r for r in poi_records(read_ntriples(table, keep=["loaded_at"])).collect()}
    assert set(found) == {7, 8}
    assert (found[7].name, found[7].lon, found[7].lat, found[7].term_ids, found[7].phone) == (" New ", 16.2, 48.2, [3, 12], None)
    assert found[7].updated_at == datetime(2026, 3, 4)
    assert (found[8].name, found[8].lon, found[8].term_ids, found[8].updated_at) == (None, None, None, datetime(2026, 3, 5))
