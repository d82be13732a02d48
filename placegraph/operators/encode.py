"""Category encodings of POIs: one-hot vectors, averaged word vectors and landmark MDS.

* one-hot: ``CountVectorizer(binary=True)`` gives sparse 0/1 vectors; the vocabulary is
  the only thing collected (one entry per distinct category).
* word vectors: Spark ML ``Word2Vec`` trained on the POIs' category sets as sentences;
  a POI is the mean of its categories' vectors.
* landmark MDS (de Silva and Tenenbaum, 2004): classical scaling of the Jaccard
  distances among L landmark POIs (an L×L eigenproblem of fixed size on the driver), then
  every POI is placed by a linear map of its squared distances to the landmarks. The
  landmarks' categories enter the plan as literals, so placement is a JVM-side projection.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import CountVectorizer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from placegraph.operators.ranking import row_number_within
from placegraph.session import checkpoint_dir
from placegraph.sinks.writers import materialise


def one_hot(pois: DataFrame, binary: bool = True) -> DataFrame:
    """(poi_id, features) sparse one-hot vectors of the categories."""
    checkpoint_dir(pois.sparkSession)
    df = pois.select("poi_id", F.array_distinct("categories").alias("categories")).checkpoint()
    distinct = df.select(F.explode("categories")).distinct().count()  # the default vocabulary size drops rare categories
    model = CountVectorizer(inputCol="categories", outputCol="features", binary=binary, minDF=1.0,
                            vocabSize=max(distinct, 1)).fit(df)
    return model.transform(df).select("poi_id", "features")


def word2vec_encoding(pois: DataFrame, dims: int = 100, iterations: int = 1, seed: int = 1,
                      min_count: int = 1, partitions: int | None = None) -> DataFrame:
    """(poi_id, vector array<double>): mean word vector of each POI's sorted categories.

    Training runs in ``partitions`` tasks (default: the session's default parallelism).
    """
    df = pois.select("poi_id", F.array_sort(F.array_distinct("categories")).alias("categories"))
    w2v = Word2Vec(vectorSize=dims, minCount=min_count, maxIter=iterations, seed=seed,
                   numPartitions=partitions or pois.sparkSession.sparkContext.defaultParallelism, inputCol="categories", outputCol="features")
    model = w2v.fit(df)
    return model.transform(df).select("poi_id", vector_to_array("features").alias("vector"))


def one_hot_records(pois: DataFrame) -> DataFrame:
    """(poi_id, dims, positions, values): one-hot vectors with positions in category order.

    Categories are numbered by a distributed ranking, so no vocabulary reaches the driver.
    """
    rows = pois.select("poi_id", F.explode(F.array_distinct("categories")).alias("category"))
    numbered = row_number_within(rows.select(F.lit(0).alias("_all"), "category").distinct(), ["_all"], ["category"], "_rank")
    dims = numbered.agg(F.count(F.lit(1)).cast("int").alias("dims"))
    found = (rows.join(numbered, "category").groupBy("poi_id")
             .agg(F.array_sort(F.collect_set(F.col("_rank") - 1)).alias("positions")))
    none = F.array().cast("array<int>")
    return (pois.select("poi_id").join(found, "poi_id", "left").crossJoin(F.broadcast(dims))
            .select("poi_id", "dims", F.coalesce("positions", none).alias("positions"))
            .withColumn("values", F.transform("positions", lambda p: F.lit(1.0))))


def vector_records(vectors: DataFrame, column: str) -> DataFrame:
    """(poi_id, dims, positions, values) of dense vectors: their non-zero elements."""
    used = F.filter(F.transform(column, lambda v, i: F.struct(i.alias("i"), v.alias("v"))), lambda e: e["v"] != 0)
    return (vectors.select("poi_id", F.size(column).alias("dims"), used.alias("_used"))
            .select("poi_id", "dims", F.col("_used.i").alias("positions"), F.col("_used.v").alias("values")))


def _centred(squares: np.ndarray) -> np.ndarray:
    h = np.eye(len(squares)) - 1.0 / len(squares)
    return -0.5 * h @ squares @ h


def additive_constant(distances: np.ndarray) -> float:
    """The smallest number that makes distances Euclidean when added to all between different points (Cailliez, 1983)."""
    n = len(distances)
    problem = np.block([[np.zeros((n, n)), 2 * _centred(distances ** 2)], [-np.eye(n), -4 * _centred(distances)]])
    return max(0.0, float(np.linalg.eigvals(problem).real.max()))


def _classical_scaling(d2: np.ndarray, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Landmark coordinates' pseudo-inverse map (dims × L) and mean squared distances (L)."""
    n = d2.shape[0]
    vals, vecs = np.linalg.eigh(_centred(d2))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    keep = [i for i in range(min(dims, n)) if vals[i] > 1e-12]
    sharp = np.zeros((dims, n))
    for r, i in enumerate(keep):
        sharp[r] = vecs[:, i] / np.sqrt(vals[i])
    return sharp, d2.mean(axis=0)


def mds_coordinates(pois: DataFrame, dims: int = 2, landmarks: int = 64, seed: int = 11, additive: bool = True) -> DataFrame:
    """(poi_id, coordinate array<double>) placing POIs so distances approximate Jaccard distances.

    Landmarks are the category sets of the ``landmarks`` POIs with the smallest seeded hash (a
    distributed top-k; only those sets reach the driver). Jaccard distances are not Euclidean;
    with ``additive`` all but zero distances grow by :func:`additive_constant`, which keeps
    their order, otherwise the part that does not fit is ignored.
    """
    cats = materialise(pois.select("poi_id", F.array_distinct("categories").alias("categories")), "poi_categories")
    picked = (cats.where(F.col("categories").isNotNull()).orderBy(F.xxhash64("poi_id", F.lit(seed)), "poi_id").limit(landmarks).collect())
    sets = sorted({tuple(sorted(r["categories"])) for r in picked})
    n = len(sets)
    if n == 0:
        return cats.select("poi_id", F.array().cast("array<double>").alias("coordinate"))
    d = np.array([[1.0 - len(set(a) & set(b)) / (len(set(a) | set(b)) or 1) if a != b else 0.0 for b in sets] for a in sets])
    more = additive_constant(d) if additive else 0.0
    sharp, mean_d2 = _classical_scaling((d + more * (1 - np.eye(n))) ** 2, dims)
    known = F.array(*[F.array(*[F.lit(c) for c in s]).cast("array<string>") for s in sets])

    both = F.transform(known, lambda landmark: F.size(F.array_intersect("categories", landmark)))

    def square(shared: Column, size: Column) -> Column:
        either = F.size("categories") + size - shared
        # equal sets lie in one place, so nothing is added between them
        return F.when(either == shared, 0.0).otherwise((1.0 + more - shared / either) ** 2)

    def coordinate(k: int) -> Column:
        weights = F.array(*[F.lit(float(-0.5 * w)) for w in sharp[k]])
        return F.aggregate(F.zip_with("_above", weights, lambda x, w: x * w), F.lit(0.0), lambda total, x: total + x)

    means = F.array(*[F.lit(float(m)) for m in mean_d2])
    sizes = F.array(*[F.lit(len(s)) for s in sets])
    squares = F.zip_with("_both", sizes, square)
    placed = (cats.select("poi_id", "categories", both.alias("_both"))
              .select("poi_id", F.zip_with(squares, means, lambda x, m: x - m).alias("_above")))
    return placed.select("poi_id", F.array(*[coordinate(k) for k in range(dims)]).alias("coordinate"))
