"""Hot map cells: scores of POIs summed per grid cell and its eight neighbours.

Each cell hands its sum to the cells around it, so the neighbourhood sums are one more
aggregation over cells and no pair of POIs is ever built.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, functions as F

from placegraph.sinks.writers import materialise

CELL = ["cell_x", "cell_y"]


def _cell(coordinate: str, side: Decimal) -> Column:
    """Cell number of a coordinate; decimals keep points on an edge in the eastern or northern cell."""
    return F.floor(F.col(coordinate).cast("decimal(20,17)") / F.lit(side)).cast("bigint")


def cell_scores(rows: DataFrame, side: str = "0.005", neighbour_weight: float = 1.0) -> DataFrame:
    """(cell_x, cell_y, pois, score) of every cell with a score in or around it.

    ``rows`` are scored POIs (poi_id, lon, lat, score). Rows without a finite score or with
    coordinates off the map are left out, and repeated rows count once. A cell's score adds
    ``neighbour_weight`` times the scores of the eight cells around it; ``pois`` is null in a
    cell that holds no POI itself.
    """
    step = Decimal(side)
    kept = (rows.where((F.abs("score") < float("inf")) & F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90))
            .select("poi_id", "lon", "lat", "score").distinct())
    cells = (kept.groupBy(_cell("lon", step).alias("cell_x"), _cell("lat", step).alias("cell_y"), "poi_id").agg(F.sum("score").alias("score"))
             .groupBy(*CELL).agg(F.count(F.lit(1)).alias("pois"), F.sum("score").alias("score")))
    around = [F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
    own = (F.col("to.dx") == 0) & (F.col("to.dy") == 0)
    return (cells.select("*", F.explode(F.array(*around)).alias("to"))
            .groupBy((F.col("cell_x") + F.col("to.dx")).alias("cell_x"), (F.col("cell_y") + F.col("to.dy")).alias("cell_y"))
            .agg(F.max(F.when(own, F.col("pois"))).alias("pois"),
                 F.round(F.sum(F.when(own, F.col("score")).otherwise(F.col("score") * neighbour_weight)), 6).alias("score")))


def _hottest_first() -> list[Column]:
    return [F.desc("score"), *map(F.col, CELL)]


def _hottest(cells: DataFrame, k: int) -> DataFrame:
    return cells.where(F.col("pois").isNotNull()).orderBy(*_hottest_first()).limit(k)


def hot_cells(rows: DataFrame, side: str = "0.005", neighbour_weight: float = 1.0, k: int = 50) -> DataFrame:
    """(rank, cell_x, cell_y, pois, score) of the ``k`` cells with the highest :func:`cell_scores`.

    Only cells that hold a POI are ranked; ties go to the smaller cell_x, then cell_y.
    """
    top = _hottest(cell_scores(rows, side, neighbour_weight), k)
    return top.select(F.row_number().over(Window.orderBy(*_hottest_first())).alias("rank"), *CELL, "pois", "score")


def _places(cells: DataFrame, chosen: DataFrame, when: str) -> DataFrame:
    """Score of the chosen cells and their rank among all cells that hold a POI."""
    own = chosen.join(cells, CELL, "left").select(*CELL, "pois", F.coalesce("score", F.lit(0.0)).alias(f"score_{when}"))
    other = cells.where(F.col("pois").isNotNull()).select(F.struct(*CELL).alias("_at"), F.col("score").alias("_score"))
    ahead = (F.col("_score") > F.col(f"score_{when}")) | ((F.col("_score") == F.col(f"score_{when}")) & (F.col("_at") <= F.struct(*CELL)))
    ranks = (other.join(F.broadcast(own.where(F.col("pois").isNotNull())), ahead)
             .groupBy(*CELL).agg(F.count(F.lit(1)).alias(f"rank_{when}")))
    return own.drop("pois").join(ranks, CELL, "left")


def hot_cell_changes(before: DataFrame, after: DataFrame, side: str = "0.005", neighbour_weight: float = 1.0, k: int = 50) -> DataFrame:
    """Ranks and scores, in two deliveries, of the cells that are among the ``k`` hottest of either.

    A cell without any score in or around it has score 0 in that delivery, and one that holds no
    scored POI there has no rank. At most 2 ``k`` cells are compared with all others.
    """
    old = materialise(cell_scores(before, side, neighbour_weight), "cells_before")
    new = materialise(cell_scores(after, side, neighbour_weight), "cells_after")
    chosen = materialise(_hottest(old, k).select(*CELL).union(_hottest(new, k).select(*CELL)).distinct(), "cells_compared")
    both = _places(old, chosen, "before").join(_places(new, chosen, "after"), CELL)
    return both.select(*CELL, "rank_before", "rank_after", "score_before", "score_after",
                       F.round(F.col("score_after") - F.col("score_before"), 6).alias("change"))


def cell_records(cells: DataFrame, side: str = "0.005") -> DataFrame:
    """(value): text lines 'cell_x_cell_y;POLYGON((...));score' with the outline of each cell."""
    step = F.lit(Decimal(side))
    x = [((F.col("cell_x") + i).cast("decimal(20,0)") * step).cast("string") for i in (0, 1)]
    y = [((F.col("cell_y") + i).cast("decimal(20,0)") * step).cast("string") for i in (0, 1)]
    corners = [F.concat_ws(" ", x[i], y[j]) for i, j in ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))]
    outline = F.concat(F.lit("POLYGON(("), F.concat_ws(", ", *corners), F.lit("))"))
    return cells.select(F.concat_ws(";", F.concat_ws("_", *CELL), outline, F.col("score").cast("string")).alias("value"))
