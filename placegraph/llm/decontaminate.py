"""Find benchmark passages in documents with a prefix-filtered set join.

Every run of ``window`` consecutive words of a benchmark item is a set that a document must
hold whole, so by the prefix principle one word per window is enough to find candidates.
Words are ordered by rarity in the benchmark, longer words first among equally rare ones,
and each window is joined on its rarest word only. The word's place in the window fixes
where the window must begin in the document; candidates that would start before the text or
run past its end are dropped, and the rest are compared word by word.

The documents pass through the join unshuffled: the window table is broadcast after its
size has been measured, and a benchmark above the bound is joined in several blocks, each
below it. Only finds are shuffled.

Defined cases: an item with fewer words than a window, but at least one, is one window; null
texts and texts without words hold nothing and are never contaminated; repeated rows all get
the same result; rows that share an id but not the text are judged apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

WORD_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BROADCAST_BYTES = 64 << 20
WINDOW_OVERHEAD = 64


def words_of(text: Column) -> Column:
    """Words in order; the first or last entry is empty where the text begins or ends with a gap."""
    return F.split(text, WORD_GAP)


def n_words(words: Column) -> Column:
    """Number of words in an array of ``words_of``."""
    empty_ends = (F.get(words, F.lit(0)) == "").cast("int") + (F.element_at(words, -1) == "").cast("int")
    return F.coalesce(F.greatest(F.size(words) - empty_ends, F.lit(0)), F.lit(0)).cast("long")


def benchmark_windows(benchmark: DataFrame, window: int = 13, item_col: str = "item_id",
                      text_col: str = "text") -> DataFrame:
    """(prefix, place, length, passage, items): one row per distinct window of the benchmark.

    ``prefix`` is the window's rarest word, ``place`` its first position there, ``passage``
    the window's words joined by spaces, ``items`` the items that hold it.
    """
    text = F.translate(F.col(text_col), UPPER, LOWER)
    items = (benchmark.select(F.col(item_col).cast("string").alias("item_id"),
                              F.filter(words_of(text), lambda w: w != "").alias("words"))
             .where(F.size("words") > 0))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = (items.select("item_id", "words", F.explode(starts).alias("start"))
               .select("item_id", F.slice("words", F.col("start"), F.lit(window)).alias("words"))
               .groupBy("words").agg(F.collect_set("item_id").alias("items")))
    rarity = items.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    rarest = (windows.select("words", "items", F.posexplode("words").alias("place", "word")).join(rarity, "word")
              .groupBy("words", "items")
              .agg(F.min(F.struct("uses", (-F.length("word")).alias("shorter"), "word", "place")).alias("first")))
    return rarest.select(F.lower("first.word").alias("prefix"), F.col("first.place").alias("place"),
                         F.size("words").alias("length"), F.array_join("words", " ").alias("passage"), "items")


def _found(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, length, items) for each place where a document holds a window.

    Single words are compared in full lower case first, which costs little and can only add
    candidates; the comparison of whole passages folds A to Z alone.
    """
    # an outer explode: the inner one would repeat the split in a filter of its own
    words = texts.select("doc_id", "text_hash", "words", F.posexplode_outer("words").alias("at", "word"))
    start = F.col("at") - F.col("place")
    passage = F.array_join(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length")), " ")
    return (words.withColumn("prefix", F.lower("word")).join(F.broadcast(windows), "prefix")
            .where((start >= 0) & (start + F.col("length") <= F.size("words"))
                   & (F.translate(passage, UPPER, LOWER) == F.col("passage")))
            .select("doc_id", "text_hash", start.alias("start"), "length", "items"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, least_share: float = 0.05,
                  id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """(doc_id, text_hash, n_words, n_hit, items, contaminated), one row per document.

    ``n_hit`` counts the words inside any found window, ``items`` lists the items with a find.
    A document is contaminated if at least ``least_share`` of its words are hit.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                        words_of(F.col(text_col)).alias("words"))
    windows = benchmark_windows(benchmark, window, item_col).cache()
    size = windows.agg(F.sum(F.length("passage") * 2 + F.size("items") * 24 + WINDOW_OVERHEAD)).first()[0] or 0
    blocks = size // BROADCAST_BYTES + 1
    found = _found(texts, windows)
    if blocks > 1:
        block = F.pmod(F.xxhash64("passage"), F.lit(blocks))
        found = _found(texts, windows.where(block == 0))
        for b in range(1, blocks):
            found = found.unionByName(_found(texts, windows.where(block == b)))
    in_text = Window.partitionBy("doc_id", "text_hash").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = F.greatest(end - F.greatest("start", F.coalesce(F.max(end).over(in_text), F.lit(0))), F.lit(0))
    hits = (found.withColumn("covered", covered).groupBy("doc_id", "text_hash")
            .agg(F.sum("covered").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "n_hit", "items"))
    counted = texts.select("doc_id", "text_hash", n_words(F.col("words")).alias("n_words"))
    return (counted.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left")
            .select("doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(least_share))))
