"""Joins whose rows crowd on a few keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: A key counts as hot if it holds more than this part of all rows; so there are fewer hot keys than this.
HOT_PARTS = 1000
#: Pieces into which the rows of a hot key are dealt.
PIECES = 64


def hot_keys(rows: DataFrame, key: str, total: int) -> DataFrame:
    """(key): the fewer than ``HOT_PARTS`` keys that hold more than such a part of the ``total`` rows."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") * HOT_PARTS > total).select(key)


def spread_join(rows: DataFrame, values: DataFrame, key: str, hot: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``rows`` with one row of ``values`` per ``key``; the rows of each ``hot`` key go to many tasks.

    Adaptive execution splits crowded partitions only above a size, and not beside every plan.
    Here the rows of hot keys are dealt into pieces, and each piece meets its own copy of the value.
    """
    marked = F.broadcast(hot.select(key, F.lit(PIECES).alias("_pieces")))  # fewer than HOT_PARTS rows
    pieces = F.coalesce("_pieces", F.lit(1))
    dealt = rows.join(marked, key, "left").withColumn("_piece", F.pmod(F.xxhash64(*rows.columns), pieces).cast("int"))
    copied = values.join(marked, key, "left").withColumn("_piece", F.explode(F.sequence(F.lit(0), pieces - 1)))
    return dealt.drop("_pieces").join(copied.drop("_pieces"), [key, "_piece"], how).drop("_piece")
