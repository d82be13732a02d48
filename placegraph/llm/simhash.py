"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits: bit i is set if more than half of the hashes of the text's word
shingles have it set. Fingerprints are cut into two 32-bit segments. If two of them differ
in at most r bits, then either the first segments differ in at most a bits or the second
ones in at most b, for any a + b = r - 1. So each segment has a table of exact values, every
fingerprint looks up the small Hamming ball around its own segment, and matches are verified
on all 64 bits.

Equal fingerprints are merged first, so thousands of copies cost one lookup, and only links
between different fingerprints go on to the connected components.

Defined cases: a null text, or one without words, has fingerprint zero; fewer words than a
shingle form one shingle; rows without id take part, but a group's id is the smallest one
there is (null if it has none); an empty table gives no rows.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from placegraph.llm.storage import materialise
from placegraph.llm.words import slices
from placegraph.operators.graph import connected_components

HASH_SEED = 42
SEGMENT_BITS = 32
WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """The unsigned fingerprint of one text: ASCII letters folded, words split at ASCII white space."""
    ones, total, words = np.zeros(64, np.int64), 0, []

    def count(shingles: list[bytes]) -> None:
        nonlocal ones, total
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)

    for piece in slices((text or "").encode().lower(), WHITE_SPACE):
        words += piece.split()
        whole = max(len(words) - shingle + 1, 0)
        if whole:
            count([b" ".join(words[i:i + shingle]) for i in range(whole)])
        words = words[whole:]  # the next piece begins with these
    if words and not total:
        count([b" ".join(words)])
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) with the fingerprint's 64 bits in a signed long."""
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = np.fromiter((text_fingerprint(t.as_py(), shingle) for t in texts), dtype=np.uint64, count=len(texts))
        return pa.array(found.view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col)).alias("fingerprint"))


def _ball(radius: int) -> list[int]:
    """Bit masks of a segment with at most ``radius`` bits set."""
    return [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(SEGMENT_BITS), n)]


def links(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """(src, dst) pairs of different fingerprints at most ``max_distance`` bits apart.

    Of the two members of a pair only the one whose lowest differing segment bit is 0 looks
    the other up, which halves the lookups.
    """
    if not 1 <= max_distance <= 5:
        raise ValueError("two segments serve distances from 1 to 5")
    radii = (max_distance // 2, (max_distance - 1) // 2)
    low = F.lit((1 << SEGMENT_BITS) - 1)
    segments = (F.shiftrightunsigned("fingerprint", SEGMENT_BITS), F.col("fingerprint").bitwiseAND(low))
    table = distinct.select(F.col("fingerprint").alias("dst"), F.posexplode(F.array(*segments)).alias("segment", "value"))
    probes = None
    for number, (segment, radius) in enumerate(zip(segments, radii)):
        masks = F.array(*[F.lit(m).cast("long") for m in _ball(radius)])
        asked = distinct.select(F.col("fingerprint").alias("src"), segment.alias("own"), F.explode(masks).alias("mask"))
        lowest = F.col("mask").bitwiseAND(-F.col("mask"))
        asked = (asked.where(F.col("own").bitwiseAND(lowest) == 0)
                 .select("src", F.lit(number).alias("segment"), F.col("own").bitwiseXOR(F.col("mask")).alias("value"), "mask"))
        probes = asked if probes is None else probes.unionByName(asked)
    return (probes.join(table, ["segment", "value"])
            .where((F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance)
                   & ((F.col("mask") != 0) | (F.col("src") < F.col("dst"))))
            .select("src", "dst"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per document.

    ``component_id`` is the smallest id among all documents that links reach.
    """
    marked = materialise(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(links(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(parts, "fingerprint", "left").withColumn("part", F.coalesce("component_id", "fingerprint"))
    smallest = linked.groupBy("part").agg(F.min("first_id").alias("component_id"))
    groups = linked.select("fingerprint", "part").join(smallest, "part").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
