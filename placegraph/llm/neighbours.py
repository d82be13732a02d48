"""Nearest neighbours by cosine with a forest of hash prefixes.

Every tree gives a vector a long bit string, one bit per random hyperplane, and keeps the
strings in a sorted array, where vectors with a common prefix lie side by side (Bawa, Condie
and Ganesan, 2005). A query goes down every tree to its longest matching prefix, then all
trees go up together, one bit at a time, until their ranges hold enough candidates. Those are
compared with the query exactly.

The forest alone may miss neighbours, how many depends on the vectors. So an exact check follows:
the rows of each small range of the first tree lie within a known angle of their mean direction,
and a range that may hold a vector nearer than the worst one found is compared, too. The result is
exact, for any vectors.

Vectors are dealt into blocks of bounded size by a hash of their id, queries likewise, and
each pair of blocks is one task's work; its memory does not grow with the table. Each task
returns its best few per query.

``candidates`` is the size of the summed ranges in proportion to the block. It decides how much is
compared before the check, not what is found. Vectors without any structure, as in random data,
have neighbours hardly closer than the rest, and the check can leave out little.

Defined cases: vectors that are null, zero, or hold null or non-finite parts take no part, nor
do rows without id; of rows that repeat an id the smallest vector counts; a query with fewer
candidates than ``k`` gets them all; ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

TREES, BITS = 12, 24
CANDIDATES = 1.5
BLOCK_ROWS = 8192
LEAF_ROWS = 32
_SLACK = 1e-6  # more than the rounding error of an angle between unit vectors


class PrefixForest:
    """Sorted hash strings of a block of unit vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 11):
        self.vectors, self.bits = vectors, bits
        self.planes = np.random.default_rng(seed).normal(size=(trees, vectors.shape[1], bits))
        codes = self._codes(vectors)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=1)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64)
        return np.stack([(vectors @ planes > 0) @ weights for planes in self.planes])

    def candidates(self, queries: np.ndarray, enough: int, least: int) -> Iterator[np.ndarray]:
        """Row numbers for each query, from the deepest level at which all trees hold ``enough``.

        The trees' ranges overlap, so one of them must also hold ``least`` rows by itself. Where no
        level does, all rows are candidates.
        """
        codes = self._codes(queries)
        first, last = np.zeros((2, *codes.shape), dtype=np.int64)
        last[:] = len(self.vectors)
        open_ = np.ones(len(queries), dtype=bool)
        for level in range(self.bits, 0, -1):
            rest = (1 << (self.bits - level)) - 1
            low = np.stack([np.searchsorted(s, c & ~rest, "left") for s, c in zip(self.sorted, codes)])
            high = np.stack([np.searchsorted(s, c | rest, "right") for s, c in zip(self.sorted, codes)])
            sizes = high - low
            done = open_ & (sizes.sum(axis=0) >= enough) & (sizes.max(axis=0) >= least)
            first[:, done], last[:, done] = low[:, done], high[:, done]
            open_ &= ~done
            if not open_.any():
                break
        for q in range(len(queries)):
            found = np.zeros(len(self.vectors), dtype=bool)
            for order, a, b in zip(self.order, first[:, q], last[:, q]):
                found[order[a:b]] = True
            yield np.flatnonzero(found)

    def leaves(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of each row's leaf, a short range of the first tree; the leaves' mean directions and widest angles to them."""
        leaf = np.empty(len(self.vectors), dtype=np.int64)
        leaf[self.order[0]] = np.arange(len(self.vectors)) // LEAF_ROWS
        middles = np.add.reduceat(self.vectors[self.order[0]], np.arange(0, len(self.vectors), LEAF_ROWS), axis=0)
        middles /= np.maximum(np.linalg.norm(middles, axis=1), 1e-300)[:, None]
        widest = np.zeros(len(middles))
        np.maximum.at(widest, leaf, _angle(np.einsum("ij,ij->i", self.vectors, middles[leaf])))
        # the mean of opposite vectors may vanish, and then has no direction
        widest[np.linalg.norm(middles, axis=1) < 0.5] = np.pi
        return leaf, middles, widest


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1.0, 1.0))


def _best_of_block(k: int, candidates: float):
    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(index) and len(queries):
            vectors, asked = np.stack(index["vector"]), np.stack(queries["vector"])
            lengths, asked_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(asked, axis=1)
            ids = index["vec_id"].to_numpy()
            forest = PrefixForest(vectors / lengths[:, None])
            leaf, middles, widest = forest.leaves()
            directions = asked / asked_lengths[:, None]
            # one more than k: the query itself may be among them
            for q, near in enumerate(forest.candidates(directions, int(candidates * len(ids)), k + 1)):
                own = queries["vec_id"].iat[q]

                def scored(some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                    some = some[ids[some] != own]
                    # summed row by row in one order, so that equal vectors have equal scores
                    return some, np.einsum("ij,j->i", vectors[some], asked[q]) / (lengths[some] * asked_lengths[q])

                seen = np.zeros(len(ids), dtype=bool)
                seen[near] = True
                near, score = scored(near)
                worst = np.partition(score, -k)[-k] if len(score) >= k else -1.0
                may_be_nearer = _angle(middles @ directions[q]) - widest <= _angle(worst) + _SLACK
                more, more_score = scored(np.flatnonzero(may_be_nearer[leaf] & ~seen))
                near, score = np.concatenate([near, more]), np.concatenate([score, more_score])
                best = np.lexsort((ids[near], -score))[:k]
                rows += zip([own] * len(best), ids[near][best], score[best])
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, candidates: float = CANDIDATES, block_rows: int = BLOCK_ROWS,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each query row."""
    usable = (vectors.where(is_query.isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).cast("long").alias("vec_id"), is_query.alias("asks"),
                      F.col(vector_col).cast("array<double>").alias("vector"))
              .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
                     & F.exists("vector", lambda x: x != 0))
              .groupBy("vec_id").agg(F.min("vector").alias("vector"), F.first("asks").alias("asks")))
    n, asking = usable.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("asks").cast("long")), F.lit(0))).first()
    blocks, query_blocks = -(-n // block_rows) or 1, -(-asking // block_rows) or 1
    block, query_block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks))
    index = usable.select("vec_id", "vector", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    queries = usable.where("asks").select("vec_id", "vector", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                          query_block.alias("query_block"))
    found = (index.groupBy("block", "query_block").cogroup(queries.groupBy("block", "query_block"))
             .applyInPandas(_best_of_block(k, candidates), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
