"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a share of all words in proportion to its weight, but never more than a
set number of passes over it; what that cap leaves over goes to the other sources. Whole
passes come first. The rest is a weighted random sample (Efraimidis and Spirakis, 2006):
every document draws an exponential key divided by its quality weight, and documents are
taken in key order until the word budget is met.

Prefix sums run over (source, key range) cells: a source that holds a third of all rows is
spread over hundreds of tasks. Draws come from a hash of the id, so reruns agree.

Defined cases: a null source is a source of its own and comes last; a null text has no
words; documents without words are never taken; a null or non-positive quality counts as
the smallest weight; rows equal in id and size draw the same key and are ordered by the columns
in ``keep``, else arbitrarily among themselves, which changes no count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from placegraph.llm.storage import materialise

WORD = r"[^\x20\x09-\x0D]+"
LOWEST_QUALITY = 1e-3
CELLS_PER_E_FOLD = 256


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    marks = F.regexp_replace(text, WORD + r"[\x20\x09-\x0D]*", "w")
    lead = F.when(F.rlike(text, F.lit(r"^[\x20\x09-\x0D]")), F.length(F.regexp_extract(text, r"^[\x20\x09-\x0D]+", 0))).otherwise(0)
    return F.coalesce(F.length(marks) - lead, F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_passes: int = 3) -> DataFrame:
    """(source, source_size, target): words wanted from each source, one row per source.

    Weights repeat over the sources in code point order. With a cap on passes the fair
    shares are min(cap, level * weight) for one common level; it is found by going through
    the sources in the order in which they reach their caps.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.partitionBy(F.lit(1)).orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    capped = (sources.withColumn("weight", weight)
              .withColumn("cap", F.col("source_size").cast("double") * max_passes)
              .withColumn("full_at", F.col("cap") / F.col("weight")))
    filling = Window.partitionBy(F.lit(1)).orderBy("full_at", F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(1))
    total = F.sum("source_size").over(every)
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (capped.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(every))
            .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def sampling_key(record_id: Column, quality: Column, seed: int) -> Column:
    """An exponential draw divided by the quality weight; small keys are taken first."""
    uniform = (F.shiftrightunsigned(F.xxhash64(record_id, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    weight = F.greatest(F.coalesce(F.nanvl(quality, F.lit(None)), F.lit(0.0)), F.lit(LOWEST_QUALITY))
    return -F.log(uniform) / weight


def mix_to_targets(docs: DataFrame, quality: Column | None = None, weights: tuple[float, ...] = (1, 2, 3),
                   max_passes: int = 3, seed: int = 42, id_col: str = "doc_id", size_col: str = "size",
                   source_col: str = "source", keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, size, source_size, target, taken, copies, source, *keep), one row per document.

    ``copies`` says how often the mix holds the document and ``taken`` how many words that
    makes. ``size_col`` holds the words of each document (see ``word_count``). ``quality`` is a
    column of ``docs``; without it all documents weigh the same. ``keep`` names further columns that
    tell rows with the same id apart; they also order rows that are equal in id and size.
    """
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                        F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size"),
                        (F.lit(1.0) if quality is None else quality.cast("double")).alias("quality"), *keep)
    key = sampling_key(F.col("doc_id"), F.col("quality"), seed)
    keyed = materialise(sized.withColumn("key", key)
                        .withColumn("cell", F.floor(F.log("key") * CELLS_PER_E_FOLD)).drop("quality"), "mixing")
    targets = source_targets(keyed, weights, max_passes)
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (keyed.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
             .withColumn("before", F.coalesce(F.sum("cell_size").over(earlier), F.lit(0)))
             .withColumnRenamed("source", "at_source").withColumnRenamed("cell", "at_cell"))
    goals = (cells.join(targets, F.col("at_source").eqNullSafe(F.col("source"))).drop("source", "cell_size")
             .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
             .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))
    in_cell = Window.partitionBy("source", "cell").orderBy("key", "doc_id", "size", *keep).rowsBetween(Window.unboundedPreceding, 0)
    placed = keyed.join(goals, F.col("source").eqNullSafe(F.col("at_source")) & (F.col("cell") == F.col("at_cell")))
    middle = F.col("before") + F.sum("size").over(in_cell) - F.col("size") / 2
    copies = F.when(F.col("size") > 0, F.col("passes") + (middle <= F.col("rest")).cast("long")).otherwise(0)
    return (placed.withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    F.col("copies").cast("int").alias("copies"), "source", *keep))
