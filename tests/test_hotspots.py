"""Hot cells against a plain computation on decimals."""

import random
from collections import defaultdict
from decimal import Decimal

from placegraph.operators.hotspots import cell_records, hot_cell_changes, hot_cells

ROWS = "poi_id bigint, lon double, lat double, score double"


def expected(rows, k):
    points, ids = defaultdict(float), defaultdict(set)
    for poi, lon, lat, score in set(rows):
        cell = tuple(int((Decimal(str(v)) / Decimal("0.005")).to_integral_value("ROUND_FLOOR")) for v in (lon, lat))
        points[cell] += score
        ids[cell].add(poi)
    found = []
    for x, y in ids:
        total = sum(points.get((x + i, y + j), 0.0) for i in (-1, 0, 1) for j in (-1, 0, 1))
        found.append((-round(total, 6), x, y, len(ids[x, y])))
    return [(n + 1, x, y, pois, -score) for n, (score, x, y, pois) in enumerate(sorted(found)[:k])]


def test_ranks_match_a_plain_computation(spark):
    pick = random.Random(5)
    rows = [(pick.randrange(60), round(pick.choice([-0.01, 16.38]) + pick.randrange(9) * 0.0025, 4), round(48.2 + pick.randrange(9) * 0.0025, 4),
             float(pick.randrange(-3, 9))) for _ in range(300)]
    found = hot_cells(spark.createDataFrame(rows + rows[:50], ROWS), k=12)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == expected(rows, 12)


def test_unusable_rows_are_left_out(spark):
    rows = [(1, 16.385, 48.2, 2.0), (2, 16.385, 48.2, None), (3, 16.385, 48.2, float("nan")), (4, 16.385, 48.2, float("inf")),
            (5, 181.0, 48.2, 9.0), (6, None, 48.2, 9.0)]
    found = hot_cells(spark.createDataFrame(rows, ROWS))
    assert [tuple(r) for r in found.collect()] == [(1, 3277, 9640, 1, 2.0)]
    assert cell_records(found).first().value == ("3277_9640;POLYGON((16.385 48.200, 16.390 48.200, 16.390 48.205, 16.385 48.205, "
                                                 "16.385 48.200));2.0")
    assert hot_cells(spark.createDataFrame([], ROWS)).count() == 0


def test_changes_between_deliveries(spark):
    pick = random.Random(6)

    def delivery(west):
        return [(i, round(west + pick.randrange(12) * 0.005, 4), round(48.2 + pick.randrange(12) * 0.005, 4), float(pick.randrange(-3, 9))) for i in range(60)]

    old, new = delivery(16.38), delivery(16.41)
    k = 8
    ranked = [{(x, y): (rank, score) for rank, x, y, _, score in expected(rows, 10**6)} for rows in (old, new)]
    hot = {cell for places in ranked for cell, (rank, _) in places.items() if rank <= k}

    def score(rows, cell):
        at = [(Decimal(str(lon)) // Decimal("0.005"), Decimal(str(lat)) // Decimal("0.005"), s) for _, lon, lat, s in set(rows)]
        return sum(s for x, y, s in at if abs(x - cell[0]) <= 1 and abs(y - cell[1]) <= 1)

    want = {(*c, ranked[0].get(c, [None])[0], ranked[1].get(c, [None])[0], score(old, c), score(new, c), score(new, c) - score(old, c)) for c in hot}
    frames = [spark.createDataFrame(rows, ROWS) for rows in (old, new)]
    assert {tuple(r) for r in hot_cell_changes(*frames, k=k).collect()} == want
    assert any(None in row for row in want)
    same = hot_cell_changes(frames[0], frames[0], k=k).collect()
    assert len(same) == k and all(r.change == 0 and r.rank_before == r.rank_after for r in same)
    assert hot_cell_changes(frames[0].limit(0), frames[1].limit(0)).count() == 0
