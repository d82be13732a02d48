"""Audit how filters interact: what each one removes, in every order of applying them.

Every document gets a mask with one bit per filter that it fails. A part of the corpus, such as
a language, is then summed up by at most 2**n counts, and these make up its decision diagram:
one level per filter, two branches per node (pass, fail), equal nodes shared, and the documents
that arrive counted at the leaves. Following the pass branches from the root gives the steps of
one order: each fail branch on the way holds the documents that this filter removes. The next
order is reached by swapping two adjacent levels, which touches only the nodes of these two;
going through all orders takes one swap each.

Only counts per part and mask leave the tasks that read the texts. Copies are found by grouping
text digests: the first of each group is counted apart, so no text is joined with its copies.

Defined cases: a null text is empty, and an empty one fails every filter on length; a null part
is the empty string; a null label counts as 0, of repeated labels the largest counts; of rows
that share a text the one with the smallest id is the original, rows without id come last, and
of rows that repeat an id and a text all but one are copies; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from string import ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from placegraph.llm.storage import materialise
from placegraph.llm.words import slices

#: Filters by letter; E, the copies, comes from grouping.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 200, 50, 3
SYMBOLS = b"#$%&*|"
COPY = 1 << FILTERS.index("E")
WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")
STEPS = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def count_words(data: bytes) -> tuple[int, int]:
    """All and distinct words between ASCII white space."""
    total, distinct = 0, set()
    for piece in slices(data, WHITE_SPACE):
        words = piece.split()
        total += len(words)
        distinct.update(words)
    return total, len(distinct)


def failure_mask(text: str | None) -> int:
    """The filters A to D that a text fails, as bits: few words, few distinct ones, many capitals, symbols."""
    text = text or ""
    data = text.encode()
    words, distinct = count_words(data)
    capitals = len(data) - len(data.translate(None, ascii_uppercase.encode()))
    failed = (words < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT_PERCENT * words, 100 * capitals > MOST_CAPITALS_PERCENT * len(text),
              len(data.translate(None, SYMBOLS)) < len(data))
    return sum(fails << bit for bit, fails in enumerate(failed))


class Diagram:
    """A decision diagram over failure masks with counts at its leaves.

    ``levels[i]`` holds the nodes of the i-th filter in ``order``; a node is a [pass, fail] pair of
    nodes of the next level, and leaves are positions in ``counts``.
    """

    def __init__(self, filters: str, weights: dict[int, tuple[int, ...]]):
        self.order, self.levels = filters, [{} for _ in filters]
        width = len(next(iter(weights.values())))
        self.counts = sorted({(0,) * width, *weights.values()})
        leaf = {count: i for i, count in enumerate(self.counts)}
        self.root = self._build(0, 0, lambda mask: leaf[weights.get(mask, (0,) * width)])

    def _build(self, level: int, mask: int, leaf_of) -> list | int:
        if level == len(self.order):
            return leaf_of(mask)
        return self._node(level, self._build(level + 1, mask, leaf_of), self._build(level + 1, mask | 1 << level, leaf_of))

    def _node(self, level: int, passed: list | int, failed: list | int) -> list:
        """The node with these branches, shared if the level has it."""
        key = tuple(b if isinstance(b, int) else id(b) for b in (passed, failed))
        return self.levels[level].setdefault(key, [passed, failed])

    def swap(self, level: int) -> None:
        """Exchange a level with the next one. Nodes above stay as they are."""
        upper = list(self.levels[level].values())
        self.levels[level], self.levels[level + 1] = {}, {}
        for node in upper:
            (both, second), (first, neither) = node
            node[:] = self._node(level + 1, both, first), self._node(level + 1, second, neither)
            self.levels[level][tuple(map(id, node))] = node
        self.order = self.order[:level] + self.order[level + 1] + self.order[level] + self.order[level + 2:]

    def total(self, node: list | int) -> np.ndarray:
        """Counts of all documents below a node."""
        return np.array(self.counts[node]) if isinstance(node, int) else self.total(node[0]) + self.total(node[1])

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(kept, removed, failing this filter only) of each filter in order: counts along the all-pass path."""
        node = self.root
        for _ in self.order:
            passed, only = node
            while not isinstance(only, int):
                only = only[0]
            yield self.total(passed), self.total(node[1]), np.array(self.counts[only])
            node = passed


def adjacent_swaps(n: int) -> Iterator[int]:
    """Positions to swap with their right neighbours, one after the other, to see all orders of ``n`` things.

    The last thing wanders through the others, who make one swap of their own at each of its turns.
    """
    leftwards = True
    for move in chain(adjacent_swaps(n - 1), [None]) if n > 1 else ():
        yield from range(n - 2, -1, -1) if leftwards else range(n - 1)
        if move is not None:
            yield move + leftwards
        leftwards = not leftwards


def part_steps(part: str, weights: dict[int, tuple[int, int, int]], filters: str = FILTERS) -> list[tuple]:
    """Every step of every order for one part. ``weights`` are (documents, good, toxic) per mask."""
    diagram = Diagram(filters, weights)
    found = {diagram.order: list(diagram.steps())}
    for level in adjacent_swaps(len(filters)):
        diagram.swap(level)
        found[diagram.order] = list(diagram.steps())
    removed = {(order, name): step[1][0] for order, steps in found.items() for name, step in zip(order, steps)}
    failing = {order[0]: steps[0][1][0] for order, steps in found.items()}
    shapley = {name: sum(removed[order, name] for order in found) for name in filters}
    return [(part, order, number, kept[0], gone[0], failing[name] - gone[0], only[0], gone[1], gone[2], shapley[name])
            for order, steps in sorted(found.items()) for number, (name, (kept, gone, only)) in enumerate(zip(order, steps), 1)]


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, documents, good, toxic) from documents (doc_id, text, part) and labels (doc_id, quality, toxic)."""
    @F.arrow_udf("int")
    def mask_of(texts: pa.Array) -> pa.Array:
        return pa.array([failure_mask(t.as_py()) for t in texts], pa.int32())

    flags = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    kind = ["part", "mask", "good", "toxic"]
    judged = materialise(
        docs.select("doc_id", F.coalesce("part", F.lit("")).alias("part"), mask_of("text").alias("mask"),
                    F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
        .join(flags, F.col("doc_id") == F.col("labelled_id"), "left")
        .select("digest", F.col("doc_id").isNull().alias("nameless"), "doc_id", "part", "mask",
                F.coalesce(F.col("quality") == 1, F.lit(False)).cast("long").alias("good"),
                F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("long").alias("toxic")), "failure-masks")
    every = judged.groupBy(*kind).agg(F.count(F.lit(1)).alias("n")).withColumn("copy", F.lit(True))
    first = (judged.groupBy("digest").agg(F.min(F.struct("nameless", "doc_id", *kind)).alias("row"))
             .groupBy(*(F.col(f"row.{c}").alias(c) for c in kind)).agg(F.count(F.lit(1)).alias("n")))
    # all rows count as copies, then the first row of each text is moved over
    moved = first.select(*kind, F.explode(F.create_map(F.lit(True), -F.col("n"), F.lit(False), F.col("n"))).alias("copy", "n"))
    return (every.select(*kind, "copy", "n").unionByName(moved)
            .groupBy("part", (F.col("mask") + F.col("copy").cast("int") * COPY).alias("mask"))
            .agg(F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")))


def filter_steps(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """What each step of each order of the filters does to each part: the columns of ``STEPS``.

    Counts are documents of the part. ``kept`` are left after the step and ``removed`` go in it;
    ``redundant`` fail its filter but were removed earlier, ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are those removed that are labelled so, and ``shapley`` is the sum
    of what the filter removes over all orders.
    """
    def steps(counts: pd.DataFrame) -> pd.DataFrame:
        weights = dict(zip(counts["mask"].tolist(), counts[["documents", "good", "toxic"]].itertuples(index=False, name=None)))
        return pd.DataFrame(part_steps(counts["part"].iat[0], weights), columns=[c.split()[0] for c in STEPS.split(", ")])

    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(part_col).alias("part"))
    return mask_counts(named, labels).groupBy("part").applyInPandas(steps, STEPS)  # a part has one row per mask
