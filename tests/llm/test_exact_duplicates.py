"""Exact duplicates against a grouping of the whole texts in plain Python."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from placegraph.llm.exact_duplicates import exact_duplicates, text_names


def stripped(text):
    return re.sub("[\x20\x09-\x0d]", "", text or "")


@pytest.mark.parametrize("block_bytes", [500, 4096])
def test_groups_match_whole_texts(spark, texts, block_bytes):
    texts = texts | {50: texts[3].replace(" ", " \n"), 51: "abcdabcdab", 52: "abcdabcdabcd", 53: "abcd abcd ab", 54: " ", 55: "\x00"}
    # repeated rows, no ids, and columns named like those that the operator makes on its way
    rows = list(texts.items()) + [(3, texts[3]), (None, texts[3]), (None, "only here"), (None, None)]
    docs = spark.createDataFrame([(i, t, "x", 1.5) for i, t in rows], "doc_id long, text string, name string, row double").repartition(4)
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[stripped(text)].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    want = sorted((str(doc_id), str(min(groups[stripped(text)])[3]), len(groups[stripped(text)]), hashlib.sha256(stripped(text).encode()).hexdigest())
                  for doc_id, text in rows)
    found = exact_duplicates(docs, block_bytes).collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["text_sha256"]) for r in found) == want
    kept = [r for r in found if r["kept"]]
    assert len(kept) == len(groups) == len({r["text_sha256"] for r in kept}) and all(r["doc_id"] == r["keep_id"] for r in kept)


def test_names_tell_texts_apart_that_differ_in_one_late_block(spark):
    texts = [("ab" * 50 + end,) for end in ("", "a", "b", "ab", "", "b")]
    named = text_names(spark.createDataFrame(texts, "text string").withColumn("doc_id", F.lit(1)), block_bytes=4)
    assert named.select("rounds", "name").distinct().count() == 4


def test_no_documents_give_no_rows(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
