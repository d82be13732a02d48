"""Scores of stored clusterings: contingency tables, purity, NMI, pair counts, F-measure,
silhouettes, extents and run-to-run agreement.

Stored assignments are long-form rows (run_id, cluster_id, poi_id). Every score starts
from distinct member rows; a POI with two clusters in one run is not evaluated in that run
(:func:`assert_unique_assignment` lists such POIs). External scores use the POI's class,
its sorted categories joined by ``;``. All sums run as aggregations over the contingency
table, which has at most one row per (run, cluster, class).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from placegraph.operators.ranking import row_number_within


def assignments(results: DataFrame) -> DataFrame:
    """Distinct (run_id, cluster_id, poi_id) with a cluster (noise rows dropped)."""
    return (results.where(F.col("cluster_id").isNotNull())
            .select("run_id", "cluster_id", "poi_id").distinct())


def unique_members(results: DataFrame) -> DataFrame:
    """(run_id, poi_id, cluster_id) for POIs with exactly one distinct cluster in the run."""
    return (assignments(results).groupBy("run_id", "poi_id")
            .agg(F.count(F.lit(1)).alias("_nc"), F.min("cluster_id").alias("cluster_id"))
            .where(F.col("_nc") == 1).drop("_nc"))


def assert_unique_assignment(results: DataFrame) -> DataFrame:
    """(run_id, poi_id, clusters) for POIs with more than one distinct cluster in a run."""
    return (assignments(results).groupBy("run_id", "poi_id")
            .agg(F.array_sort(F.collect_list("cluster_id")).alias("clusters"))
            .where(F.size("clusters") > 1))


def cluster_sizes(results: DataFrame) -> DataFrame:
    """(run_id, cluster_id, size, rank): distinct members per cluster, rank by size then id."""
    sizes = assignments(results).groupBy("run_id", "cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return row_number_within(sizes, ["run_id"], ["size", "cluster_id"], "rank")


def cluster_members(results: DataFrame, pois: DataFrame) -> DataFrame:
    """Member rows with the POI's columns; members missing from the POI table are dropped."""
    return assignments(results).join(pois, "poi_id").select(
        "run_id", "cluster_id", "poi_id", "lon", "lat", "categories", "review")


def poi_class(categories: Column) -> Column:
    return F.array_join(F.array_sort(categories), ";")


def evaluated_members(results: DataFrame, pois: DataFrame) -> DataFrame:
    """(run_id, cluster_id, poi_id, categories) of members that are evaluated."""
    return unique_members(results).join(pois.select("poi_id", "categories"), "poi_id")


def contingency(results: DataFrame, pois: DataFrame) -> DataFrame:
    """(run_id, cluster_id, class, n)."""
    return (evaluated_members(results, pois).withColumn("class", poi_class(F.col("categories")))
            .groupBy("run_id", "cluster_id", "class").agg(F.count(F.lit(1)).alias("n")))


def purity(cells: DataFrame) -> DataFrame:
    """(run_id, n, purity) = Σ_k max_j n_kj / N."""
    top = cells.groupBy("run_id", "cluster_id").agg(F.max("n").alias("_top"), F.sum("n").alias("_size"))
    return (top.groupBy("run_id").agg(F.sum("_size").alias("n"), F.sum("_top").alias("_t"))
            .select("run_id", "n", (F.col("_t") / F.col("n").cast("double")).alias("purity")))


def _entropy_terms(cells: DataFrame, group: list[str], col: str) -> DataFrame:
    return cells.groupBy(*group, col).agg(F.sum("n").alias("_m"))


def nmi_table(cells: DataFrame, group: list[str], k: str = "cluster_id", j: str = "class") -> DataFrame:
    """(group..., mi, h_clusters, h_classes, nmi) from cells (group..., k, j, n); natural logs."""
    total = cells.groupBy(*group).agg(F.sum("n").alias("_N"))
    nk = _entropy_terms(cells, group, k).withColumnRenamed("_m", "_nk")
    nj = _entropy_terms(cells, group, j).withColumnRenamed("_m", "_nj")
    N = F.col("_N").cast("double")
    mi = (cells.join(total, group).join(nk, group + [k]).join(nj, group + [j])
          .groupBy(*group).agg(F.sum((F.col("n") / N) * F.log(N * F.col("n") / (F.col("_nk").cast("double") * F.col("_nj"))))
                               .alias("mi")))
    hk = nk.join(total, group).groupBy(*group).agg(
        (-F.sum((F.col("_nk") / N) * F.log(F.col("_nk") / N))).alias("h_clusters"))
    hj = nj.join(total, group).groupBy(*group).agg(
        (-F.sum((F.col("_nj") / N) * F.log(F.col("_nj") / N))).alias("h_classes"))
    out = mi.join(hk, group).join(hj, group)
    denom = (F.col("h_clusters") + F.col("h_classes")) / 2
    return out.select(*group, "mi", "h_clusters", "h_classes",
                      F.when(denom != 0, F.col("mi") / denom).alias("nmi"))


def nmi(cells: DataFrame) -> DataFrame:
    return nmi_table(cells, ["run_id"])


def _c2(m: Column) -> Column:
    m = m.cast("bigint")
    return F.when(m % 2 == 0, F.shiftright(m, 1) * (m - 1)).otherwise(m * F.shiftright(m - 1, 1))  # halved first: no overflow


def rand_index(cells: DataFrame) -> DataFrame:
    """(run_id, tp, fp, fn, tn, rand_index) by the pair-counting contingency formulas."""
    tp = cells.groupBy("run_id").agg(F.sum(_c2(F.col("n"))).cast("bigint").alias("tp"),
                                      F.sum("n").alias("N"))
    ck = (cells.groupBy("run_id", "cluster_id").agg(F.sum("n").alias("_m"))
          .groupBy("run_id").agg(F.sum(_c2(F.col("_m"))).cast("bigint").alias("_ck")))
    cj = (cells.groupBy("run_id", "class").agg(F.sum("n").alias("_m"))
          .groupBy("run_id").agg(F.sum(_c2(F.col("_m"))).cast("bigint").alias("_cj")))
    j = tp.join(ck, "run_id").join(cj, "run_id")
    cn = _c2(F.col("N")).cast("bigint")
    fp = F.col("_ck") - F.col("tp")
    fn = F.col("_cj") - F.col("tp")
    tn = cn - F.col("tp") - fp - fn
    return j.select("run_id", "tp", fp.alias("fp"), fn.alias("fn"), tn.alias("tn"),
                    F.when(cn > 0, (F.col("tp") + tn) / cn.cast("double")).alias("rand_index"))


def rand_index_notebook(cells: DataFrame) -> DataFrame:
    """Pair counts as the evaluation notebook forms them.

    tp and fp as usual. For clusters i < j (by id) and each class c in both: the product
    n_ic·n_jc counts as fn when c is cluster i's majority class (ties: smallest class),
    else towards fn_tn; tn = fn_tn - fn (it can be negative). rand_index =
    (tp + tn)/(tp + tn + fp + fn). Cross-cluster products come from a running sum over
    the clusters holding each class, never from pairs of POIs.
    """
    std = rand_index(cells).select("run_id", "tp", "fp")
    major = (cells.groupBy("run_id", "cluster_id")
             .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("class").alias("c"))).alias("_m"))
             .select("run_id", "cluster_id", F.col("_m.c").alias("_major")))
    w = (Window.partitionBy("run_id", "class").orderBy(F.col("cluster_id").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    later = cells.withColumn("_later", F.coalesce(F.sum("n").over(w), F.lit(0)))
    prod = later.join(major, ["run_id", "cluster_id"]).select(
        "run_id", (F.col("n") * F.col("_later")).alias("_p"), (F.col("class") == F.col("_major")).alias("_is_major"))
    sums = prod.groupBy("run_id").agg(
        F.sum(F.when(F.col("_is_major"), F.col("_p")).otherwise(0)).cast("bigint").alias("fn"),
        F.sum(F.when(~F.col("_is_major"), F.col("_p")).otherwise(0)).cast("bigint").alias("_fn_tn"))
    j = std.join(sums, "run_id")
    tn = F.col("_fn_tn") - F.col("fn")
    denom = F.col("tp") + tn + F.col("fp") + F.col("fn")
    return j.select("run_id", "tp", "fp", "fn", tn.alias("tn"),
                    F.when(denom != 0, (F.col("tp") + tn) / denom.cast("double")).alias("rand_index"))


def f_measure(pair_counts: DataFrame, beta: float = 1.5) -> DataFrame:
    """(run_id, precision, recall, f_measure); zero denominators give null."""
    tp = F.col("tp").cast("double")
    p = F.when((F.col("tp") + F.col("fp")) != 0, tp / (F.col("tp") + F.col("fp")))
    r = F.when((F.col("tp") + F.col("fn")) != 0, tp / (F.col("tp") + F.col("fn")))
    b2 = beta * beta
    f = F.when((F.lit(b2) * p + r) != 0, (b2 + 1) * p * r / (F.lit(b2) * p + r))
    return pair_counts.select("run_id", p.alias("precision"), r.alias("recall"), f.alias("f_measure"))


def evaluation_table(cells: DataFrame, beta: float = 1.5) -> DataFrame:
    """(run_id, metric, value) for purity, nmi, rand_index and f_measure."""
    pur = purity(cells).select("run_id", F.lit("purity").alias("metric"), F.col("purity").alias("value"))
    nm = nmi(cells).select("run_id", F.lit("nmi").alias("metric"), F.col("nmi").alias("value"))
    ri = rand_index(cells)
    rv = ri.select("run_id", F.lit("rand_index").alias("metric"), F.col("rand_index").alias("value"))
    fv = f_measure(ri, beta).select("run_id", F.lit("f_measure").alias("metric"), F.col("f_measure").alias("value"))
    return pur.unionByName(nm).unionByName(rv).unionByName(fv)


def run_agreement(results: DataFrame) -> DataFrame:
    """(run_a, run_b, n, nmi) between every two runs over the POIs both assign."""
    m = unique_members(results)
    a = m.select(F.col("run_id").alias("run_a"), "poi_id", F.col("cluster_id").alias("k"))
    b = m.select(F.col("run_id").alias("run_b"), "poi_id", F.col("cluster_id").alias("j"))
    cells = (a.join(b, "poi_id").where(F.col("run_a") < F.col("run_b"))
             .groupBy("run_a", "run_b", "k", "j").agg(F.count(F.lit(1)).alias("n")))
    runs = results.select("run_id").distinct()  # also runs in which no POI has a single cluster
    pairs = (runs.select(F.col("run_id").alias("run_a"))
             .join(runs.select(F.col("run_id").alias("run_b")), F.col("run_a") < F.col("run_b")))
    scores = nmi_table(cells, ["run_a", "run_b"], "k", "j")
    n = cells.groupBy("run_a", "run_b").agg(F.sum("n").alias("n"))
    return (pairs.join(n, ["run_a", "run_b"], "left").join(scores, ["run_a", "run_b"], "left")
            .select("run_a", "run_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.when(F.col("n") > 0, F.col("nmi")).alias("nmi")))


def labelled_points(vectors: DataFrame, results: DataFrame, run_id: str) -> DataFrame:
    """(poi_id, x, y, cluster) of a run's 2-d encodings joined to its distinct clusters."""
    v = (vectors.where((F.col("run_id") == run_id) & F.col("vector").isNotNull() & (F.size("vector") == 2))
         .select("poi_id", F.col("vector")[0].alias("x"), F.col("vector")[1].alias("y")).distinct())
    c = assignments(results.where(F.col("run_id") == run_id)).select("poi_id", F.col("cluster_id").alias("cluster"))
    return v.join(c, "poi_id").select("poi_id", "x", "y", "cluster")


def cluster_extents(points: DataFrame, run_id: str) -> DataFrame:
    """Per cluster and overall (cluster_id null) n and min/max of x and y; NaN rows dropped."""
    p = points.where(~F.isnan("x") & ~F.isnan("y"))
    aggs = [F.count(F.lit(1)).alias("n"), F.min("x").alias("min_x"), F.max("x").alias("max_x"),
            F.min("y").alias("min_y"), F.max("y").alias("max_y")]
    per = p.groupBy(F.col("cluster").alias("cluster_id")).agg(*aggs)
    overall = p.select("poi_id", "x", "y").distinct().agg(*aggs).select(
        F.lit(None).cast("bigint").alias("cluster_id"), "*")
    return per.unionByName(overall).select(F.lit(run_id).alias("run_id"), "cluster_id", "n",
                                           "min_x", "max_x", "min_y", "max_y")
