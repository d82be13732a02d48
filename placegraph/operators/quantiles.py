"""Exact order statistics per group without putting a group into one task.

``n_plus_1_quartiles`` computes the quartiles of the n+1 position rule (the estimate of
commons-math ``Percentile``): pos = p (n + 1); pos < 1 gives the smallest value, pos >= n
the largest, otherwise v_f + (pos - f)(v_{f+1} - v_f) with f = floor(pos).

Plan: range-partition all (group, value) rows over the cluster with a row hash as a
tie-breaker, so a group or a value holding a third of the rows still spreads over many
tasks; sort within each partition and number the rows by position. A small table of
counts per (group, partition) gives each partition's rank offset; the at most four ranks
a group needs are located in that table and picked out by (partition, position). Only the
count table and the picked rows are small; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from placegraph.session import checkpoint_dir
from placegraph.sinks.writers import materialise


def _ranks_needed(n: F.Column, p: float) -> tuple[F.Column, F.Column, F.Column]:
    pos = F.lit(p) * (n + F.lit(1)).cast("double")
    f = F.floor(pos).cast("bigint")
    lo = F.least(F.greatest(f, F.lit(1)), n)
    hi = F.least(F.greatest(f + 1, F.lit(1)), n)
    return pos, lo, hi


def exact_ranked_values(df: DataFrame, key: str, value: str, tiebreak: str,
                        ranks: DataFrame, partitions: int | None = None) -> DataFrame:
    """Values at given 1-based ranks of each group.

    ``ranks`` has columns (key, rank). Returns (key, rank, value). ``df`` must hold no
    NaN or null in ``value``.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.select(key, value, F.xxhash64(tiebreak).alias("_tb"))
              .repartitionByRange(n_parts, key, value, "_tb")
              .sortWithinPartitions(key, value, "_tb")
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint())  # both uses below must see the same ranges
    stats = ranged.groupBy(key, "_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_pos").alias("_first"))
    w = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_start", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    where = (ranks.join(stats, key)
             .where((F.col("rank") > F.col("_start")) & (F.col("rank") <= F.col("_start") + F.col("_c")))
             .select(key, "rank", "_pid", (F.col("_first") + F.col("rank") - F.col("_start") - 1).alias("_pos")))
    # stored, so that the planner knows how few places there are and need not shuffle all values
    return ranged.join(materialise(where, "rank-places"), [key, "_pid", "_pos"]).select(key, "rank", value)


def n_plus_1_quartiles(df: DataFrame, key: str = "property", value: str = "value",
                       tiebreak: str = "line_id", partitions: int | None = None) -> DataFrame:
    """(key, n, q1, q3) per group by the n+1 position rule; NaN and null values excluded."""
    clean = df.where(F.col(value).isNotNull() & ~F.isnan(value))
    counts = clean.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    pos1, lo1, hi1 = _ranks_needed(F.col("n"), 0.25)
    pos3, lo3, hi3 = _ranks_needed(F.col("n"), 0.75)
    plan = counts.select(key, "n", pos1.alias("pos1"), lo1.alias("lo1"), hi1.alias("hi1"),
                         pos3.alias("pos3"), lo3.alias("lo3"), hi3.alias("hi3"))
    ranks = (plan.select(key, F.explode(F.array("lo1", "hi1", "lo3", "hi3")).alias("rank"))
             .distinct())
    picked = exact_ranked_values(clean, key, value, tiebreak, ranks, partitions)
    vals = picked.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("rank", value))).alias("_v"))
    out = plan.join(vals, key)

    def quart(pos: str, lo: str, hi: str) -> F.Column:
        vlo = F.element_at("_v", F.col(lo))
        vhi = F.element_at("_v", F.col(hi))
        n = F.col("n")
        return (F.when(F.col(pos) < 1, vlo)
                .when(F.col(pos) >= n, vhi)
                .otherwise(vlo + (F.col(pos) - F.floor(pos)) * (vhi - vlo)))

    return out.select(key, "n", quart("pos1", "lo1", "hi1").alias("q1"),
                      quart("pos3", "lo3", "hi3").alias("q3"))


def iqr_fences(quartiles: DataFrame, factor: float = 2.5) -> DataFrame:
    """Add iqr, lower and upper fences (q1 - factor·iqr, q3 + factor·iqr)."""
    iqr = F.col("q3") - F.col("q1")
    return (quartiles.withColumn("iqr", iqr)
            .withColumn("lower", F.col("q1") - F.lit(factor) * F.col("iqr"))
            .withColumn("upper", F.col("q3") + F.lit(factor) * F.col("iqr")))


def approx_quartiles(df: DataFrame, key: str = "property", value: str = "value",
                     accuracy: int = 10000) -> DataFrame:
    """(key, n, q1, q3) with q1/q3 within n/accuracy ranks of the true quartiles.

    One aggregation with mergeable quantile sketches: partial sketches are built map-side,
    so a hot group costs no more than any other.
    """
    clean = df.where(F.col(value).isNotNull() & ~F.isnan(value))
    q = F.percentile_approx(value, [0.25, 0.75], accuracy)
    return (clean.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(key, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")))
