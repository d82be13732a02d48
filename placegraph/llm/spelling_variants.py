"""Group spelling variants: rare words that differ from a frequent one by a single character.

Letters fall into a few groups, and a word's frequency vector says how many of its letters are
in each. One inserted, deleted or replaced character changes at most one count by +1 and one by
-1. So the words are kept in a trie over their successive counts, and a search goes down it depth
first with a budget of one surplus and one deficit. The surplus is spent first: of two near words,
only one finds the other. Words at the leaves that it reaches are compared exactly.

The trie is dealt out by its upper levels: each combination of the first counts is a subtrie of
its own, and every word is sent to the few subtries that its budget reaches. Large subtries are cut
into blocks of words, and the words that search them into as many sides; each block meets each side
in a task of its own. So no task holds more than a block of words, nor grows with the table.

A word's form is the most frequent word next to it, if that is many times as frequent. Forms may
have forms themselves; the last one is the word's root.

Defined cases: a null text has no words; ties go to the first word in code point order; repeated
rows count each; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from placegraph.llm.storage import materialise
from placegraph.llm.words import in_groups, slices

LETTER, GAP = "[A-Za-zÀ-ÿ]", re.compile("[^A-Za-zÀ-ÿ]")
#: Letter groups of about the same frequency in European languages. Other characters go to those below the upper levels.
GROUPS = ("e", "a", "t", "i", "n", "o", "r", "s", "lhk", "dcw", "umv", "pgbfyqxjz")
UPPER_LEVELS = 3
MOST = 31  # higher counts are taken for this one, which never takes near words apart
BLOCK_WORDS = 1 << 16
NEAR = "word string, n_near long, near_word string, near_n long"


def word_counts(docs: DataFrame, least_length: int = 1, text_col: str = "text") -> DataFrame:
    """(word, n): runs of at least so many Latin letters with A to Z in lower case, and how often they occur."""
    word = re.compile(f"{LETTER}{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (t.as_py() or "" for batch in batches for t in batch[0])
        for group in in_groups((piece for text in texts for piece in slices(text, GAP)), 1 << 24):
            counts = Counter()
            for piece in group:
                counts.update(word.findall(piece.encode().lower().decode()))  # bytes fold A to Z only
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _hashes(codes: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of the ``n`` characters from each start."""
    value = np.zeros(len(starts), np.int64)
    for i in range(n):
        value = value * 0x1F123BB5 + codes[starts + i]
    return value


class WordTable:
    """Words with their frequency vectors and hashes of both halves, as arrays."""

    def __init__(self, words: pd.Series, counts: pd.Series, least_length: int):
        self.words, self.n = words.to_numpy(object), counts.to_numpy()
        self.lengths = lengths = np.fromiter(map(len, self.words), np.int64, len(self.words))
        self.codes = codes = np.frombuffer("".join(self.words).encode("utf-32-le"), "<u4").astype(np.int64)
        groups = UPPER_LEVELS + codes % (len(GROUPS) - UPPER_LEVELS)
        for number, letters in enumerate(GROUPS):
            groups[np.isin(codes, [ord(c) for c in letters])] = number
        owners = np.repeat(np.arange(len(lengths)), lengths)
        vectors = np.bincount(owners * len(GROUPS) + groups, minlength=len(lengths) * len(GROUPS))
        self.vectors = np.minimum(vectors, MOST).reshape(-1, len(GROUPS))
        self.ends = ends = np.cumsum(lengths)
        half, rest = least_length // 2, least_length - least_length // 2
        self.head, self.tail = _hashes(codes, ends - lengths, half), _hashes(codes, ends - rest, rest)


def common_characters(a: WordTable, b: WordTable, rows_a: np.ndarray, rows_b: np.ndarray, from_end: bool) -> np.ndarray:
    """How many characters each pair of words has in common at the start, or at the end."""
    common, going = np.zeros(len(rows_a), np.int64), np.arange(len(rows_a))
    shorter = np.minimum(a.lengths[rows_a], b.lengths[rows_b])
    at_a, at_b = ((t.ends[rows] - 1 if from_end else t.ends[rows] - t.lengths[rows]) for t, rows in ((a, rows_a), (b, rows_b)))
    step = -1 if from_end else 1
    while len(going):
        going = going[common[going] < shorter[going]]
        done = common[going] * step
        going = going[a.codes[at_a[going] + done] == b.codes[at_b[going] + done]]
        common[going] += 1
    return common


class CountTrie:
    """A trie over the frequency vectors of a block of words, one array of children per level."""

    def __init__(self, table: WordTable):
        self.table = table
        self.order = np.lexsort(table.vectors.T[::-1])
        ordered = table.vectors[self.order]
        self.none = ordered.max() + 1  # a count that no word has
        nodes, self.children = np.zeros(len(ordered), np.int64), []
        differs = np.zeros(len(ordered), bool)
        for counts in ordered.T:
            differs[1:] |= counts[1:] != counts[:-1]
            below = np.cumsum(differs)
            level = np.full((nodes[-1] + 1, self.none + 1), -1, np.int64)
            level[nodes, counts] = below
            self.children.append(level)
            nodes = below
        self.first = np.searchsorted(nodes, np.arange(nodes[-1] + 2))  # words of a leaf in the order of vectors

    def leaves(self, vectors: np.ndarray, rows: np.ndarray, nodes: np.ndarray, budget: tuple[int, ...] = (1, -1),
               level: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """(rows, leaves, whether the counts differ): what can be reached by the changes in ``budget``, made in order."""
        if level == len(self.children):
            yield rows, nodes, len(budget) < 2
            return
        for change in (0, *budget[:1]):
            wanted = np.minimum(vectors[rows, level] + change, self.none)  # -1 is the last column, which is empty, too
            found = self.children[level][nodes, wanted]
            there = found >= 0
            if there.any():
                yield from self.leaves(vectors, rows[there], found[there], budget[1:] if change else budget, level + 1)

    def near(self, asked: WordTable) -> Iterator[tuple[int, int]]:
        """(row of the asked word, row of a word next to it): each pair of words from one side only."""
        table, every = self.table, np.arange(len(asked.words))
        for rows, leaves, differ in self.leaves(asked.vectors, every, np.zeros_like(every)):
            sizes = self.first[leaves + 1] - self.first[leaves]
            ask = np.repeat(rows, sizes)
            held = self.order[np.arange(len(ask)) + np.repeat(self.first[leaves] - np.cumsum(sizes) + sizes, sizes)]
            half = (asked.head[ask] == table.head[held]) | (asked.tail[ask] == table.tail[held])
            ask, held = ask[half], held[half]
            # start and end together make up all of the longer word but one character
            common = common_characters(asked, table, ask, held, False) + common_characters(asked, table, ask, held, True)
            longer = np.maximum(asked.lengths[ask], table.lengths[held])
            close = (common >= longer - 1) & (np.minimum(asked.lengths[ask], table.lengths[held]) >= longer - 1)
            for a, h in zip(ask[close].tolist(), held[close].tolist()):
                if asked.words[a] < table.words[h] or differ:
                    yield a, h


def _near_in_block(trie: CountTrie, asked: WordTable) -> pd.DataFrame:
    """For the words of each pair found in a block: how many near ones they have there, and the most frequent."""
    number, best = Counter(), {}
    for a, h in trie.near(asked):
        pair = (asked.words[a], -int(asked.n[a])), (trie.table.words[h], -int(trie.table.n[h]))
        for (word, _), (other, less) in (pair, pair[::-1]):
            number[word] += 1
            best[word] = min(best.get(word, (1, "")), (less, other))
    return pd.DataFrame([(word, number[word], other, -less) for word, (less, other) in best.items()], columns=["word", "n_near", "near_word", "near_n"])


def _subtrie(counts: list[Column]) -> Column:
    """The number of a subtrie, from the counts of the upper levels."""
    return sum(F.greatest(F.least(count, F.lit(MOST)), F.lit(0)) * (MOST + 1) ** i for i, count in enumerate(counts))


def _reached(counts: Column) -> Column:
    """The subtries that a word's budget reaches: no change, a surplus, or a surplus and a later deficit."""
    changes = [c for c in product((0, 1, -1), repeat=UPPER_LEVELS) if [x for x in c if x] in ([], [1], [1, -1])]
    return F.array_distinct(F.array(*[_subtrie([F.get(counts, F.lit(i)) + change for i, change in enumerate(changed)]) for changed in changes]))


def near_words(words: DataFrame, least_length: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(word, n_near, near_word, near_n) for each of the different words that has others next to it.

    ``near_word`` is the most frequent one. Words have at least ``least_length`` characters.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, trie = None, [], None
        for batch in batches:
            for key, rows in batch.to_pandas().groupby(["subtrie", "block", "side"], sort=False):
                if key != current:
                    current, held, trie = key, [], None
                asking = rows["asks"].to_numpy(bool)
                if not asking.all():  # a block's own words come before those that search it
                    held.append(rows[~asking])
                if asking.any():
                    if trie is None:
                        own = pd.concat(held)
                        trie = CountTrie(WordTable(own["word"], own["n"], least_length))
                    found = _near_in_block(trie, WordTable(rows["word"][asking], rows["n"][asking], least_length))
                    yield pa.RecordBatch.from_pandas(found, pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_word", pa.string()), ("near_n", pa.int64())]), preserve_index=False)

    counts = [F.length("word") - F.length(F.translate("word", letters, "")) for letters in GROUPS[:UPPER_LEVELS]]
    own = words.select("word", "n", _subtrie(counts).alias("subtrie"))
    reached = F.get(F.transform(F.array(F.array(*counts)), _reached), F.lit(0))  # the inner function sees the counts as values
    sizes = own.groupBy("subtrie").agg(F.ceil(F.count(F.lit(1)) / block_words).cast("int").alias("blocks"))
    sizes = F.broadcast(sizes)  # at most (MOST + 1) ** UPPER_LEVELS rows
    drawn, every = F.pmod(F.xxhash64("word"), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    held = own.join(sizes, "subtrie").select("subtrie", drawn.alias("block"), every.alias("side"), F.lit(False).alias("asks"), "word", "n")
    asked = (words.select("word", "n", F.explode(reached).alias("subtrie")).join(sizes, "subtrie")
             .select("subtrie", every.alias("block"), drawn.alias("side"), F.lit(True).alias("asks"), "word", "n"))
    tile = ["subtrie", "block", "side"]
    found = held.unionByName(asked).repartition(*tile).sortWithinPartitions(*tile, "asks").mapInArrow(search, NEAR)
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near_word")).alias("best"))
            .select("word", "n_near", "best.near_word", (-F.col("best.less")).alias("near_n")))


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n), one row per word of ``words`` (word, n) that is long and frequent enough.

    ``form`` is the most frequent word one character away, if it occurs at least ``ratio`` times as
    often, and ``form_n`` its count; ``root`` is the end of the chain of forms.
    """
    used = materialise(words.where((F.length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    near = near_words(used, least_length).withColumnRenamed("word", "of")
    is_form = F.col("near_n") >= ratio * F.col("n")
    formed = materialise(used.join(near, F.col("word") == F.col("of"), "left")
                         .select("word", F.when(is_form, F.col("near_word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                 F.when(is_form, F.col("near_n")).alias("form_n")), "word-forms")
    # counts grow by the ratio with each form, which bounds the chains; each round doubles the steps taken
    longest = log(max(used.agg(F.max("n")).first()[0] or 1, ratio), ratio)
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log(longest, 2))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialise(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
