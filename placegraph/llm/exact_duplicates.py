"""Exact duplicates by deterministic naming of text blocks.

Texts are compared without their ASCII white space. Each text is cut into blocks of a fixed
size; all different blocks are sorted, and a block's place in that order is its integer name.
Then neighbouring names are paired, the different pairs are sorted and named the same way, and
so on until one name is left for each text (Karp, Miller and Rosenberg, 1972). Two texts have
equal last names, reached after equally many rounds, exactly if they are equal: names stand for
contents and never collide.

Blocks are sorted by two 64-bit hashes instead of their bytes, so whole texts cross the network
once, and of a block that repeats in a part of the table only one. Every run proves that
different blocks have different hashes, and else starts again with the next seed.

Each round halves the names of a text and only unfinished texts go on, so the number of rounds
grows with the logarithm of the longest text. The rows of a hot block or group are never
gathered: names come from distinct values and are joined back.

Defined cases: a null text is empty and equals every text of nothing but white space; rows that
repeat an id are documents of their own; of rows that are equal in length and id any one stays;
rows without id come last; an empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from placegraph.llm.storage import materialise

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BLOCK_BYTES = 4096
SEEDS = range(8)


def _blocks(data: Column, size: int) -> Column:
    """The bytes in blocks of ``size``, the last one shorter; one empty block for no bytes."""
    last = F.floor(F.greatest(F.octet_length(data) - 1, F.lit(0)) / size).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _hashes(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), block).alias("h1"), F.xxhash64(F.lit(~seed), block, F.lit(seed)).alias("h2"))


def _named(values: DataFrame, step: str) -> DataFrame:
    """The rows, all different, with ``name``: an integer that follows their sorted order."""
    return materialise(values.orderBy(*values.columns).withColumn("name", F.monotonically_increasing_id()), step)


def _hashed_texts(docs: DataFrame, data: Column, size: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Every text with the hashes of its blocks, and the hashes of all different blocks."""
    # the inner functions' argument holds the stripped text, which is so computed once per row
    measured = F.transform(F.array(data), lambda d: F.struct(
        F.sha2(d, 256).alias("text_sha256"), F.transform(_blocks(d, size), lambda b: _hashes(b, seed)).alias("blocks")))
    texts = materialise(docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("characters"), F.get(measured, F.lit(0)).alias("m"))
                        .select("doc_id", "characters", "m.*", F.monotonically_increasing_id().alias("row")), "hashed-texts")
    blocks = docs.select(F.explode(F.get(F.transform(F.array(data), lambda d: _blocks(d, size)), F.lit(0))).alias("block"))
    different = blocks.select(_hashes(F.col("block"), seed).alias("h"), "block").select("h.*", "block").distinct()
    return texts, materialise(different.select("h1", "h2"), "different-blocks")


def _paired(names: DataFrame) -> DataFrame:
    """Neighbouring names of each row made one; a last name without a neighbour is paired with -1."""
    left_one = F.col("at") % 2 == 0
    pairs = materialise(names.groupBy("row", "left", F.floor(F.col("at") / 2).cast("int").alias("at"))
                        .agg(F.max(F.when(left_one, F.col("name"))).alias("first"),
                             F.coalesce(F.max(F.when(~left_one, F.col("name"))), F.lit(-1)).alias("second")), "name-pairs")
    return (pairs.join(_named(pairs.select("first", "second").distinct(), "pair-names"), ["first", "second"])
            .select("row", F.ceil(F.col("left") / 2).cast("int").alias("left"), "at", "name"))


def text_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(row, doc_id, characters, text_sha256, rounds, name), one row per document of (doc_id, text).

    Texts are equal exactly if ``rounds`` and ``name`` are. ``characters`` counts the original text.
    """
    data = F.encode(F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, ""), "UTF-8")
    for seed in SEEDS:
        texts, different = _hashed_texts(docs, data, block_bytes, seed)
        if different.groupBy("h1", "h2").count().where("count > 1").isEmpty():
            break
    else:
        raise RuntimeError("different blocks have equal hashes under every seed")
    current = (texts.select("row", F.size("blocks").alias("left"), F.posexplode("blocks").alias("at", "h")).select("row", "left", "at", "h.*")
               .join(_named(different, "block-names"), ["h1", "h2"]).select("row", "left", "at", "name"))
    last_round = ((texts.agg(F.max(F.size("blocks"))).first()[0] or 1) - 1).bit_length()
    finished = []
    for rounds in range(last_round + 1):
        current = materialise(current, "names")
        finished.append(current.where("left = 1").select("row", F.lit(rounds).alias("rounds"), "name"))
        if rounds < last_round:
            current = _paired(current.where("left > 1"))
    return texts.drop("blocks").join(reduce(DataFrame.unionByName, finished), "row")


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per document.

    Of equal texts the row with the longest original text stays, then the one with the smallest
    id: ``keep_id``. ``text_sha256`` is that of the text without white space.
    """
    named = materialise(text_names(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), block_bytes), "text-names")
    order = F.struct((-F.col("characters")).alias("shorter"), F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")
    groups = materialise(named.groupBy("rounds", "name").agg(F.count(F.lit(1)).alias("group_size"), F.min(order).alias("best"))
                         .select("rounds", "name", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row")), "equal-texts")
    return (named.join(groups, ["rounds", "name"])
            .select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"))
