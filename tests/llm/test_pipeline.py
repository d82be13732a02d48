"""Stages of the corpus pipeline on small made-up documents."""

import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline

TEXT = "a river of light runs under seven stone bridges and over the old green house by the paper mill"


def test_one_document_of_each_group_stays(spark):
    rows = [(1, TEXT), (2, TEXT), (3, "quite another text about kings and windows"), (3, "quite another text about kings and windows"),
            (None, TEXT), (None, "a text without id that nothing else repeats"), (4, "one id"), (4, "but two different texts here")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, size string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted({rows[i] for i in (0, 2, 5, 6, 7)}, key=str)


def test_texts_with_letters_stay_with_and_without_language_labels(spark):
    texts = {1: TEXT, 2: None, 3: "", 4: "12 !! ²³ _", 5: "5 é", 6: "日本語"}
    for lang in (None, "en"):
        docs = spark.createDataFrame([(i, t, lang) for i, t in texts.items()], "doc_id long, text string, lang string")
        kept = corpus_pipeline.known_language(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted(r["doc_id"] for r in kept.collect()) == [1, 5, 6]


def test_mix_repeats_each_document_by_its_own_count_when_ids_repeat(spark, scratch):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(os.path.join(scratch, "labels.parquet"))
    rows = [(None if i % 2 else i // 20, f"{source} text number {i} of ten words in all, made up", source) for source in "abc" for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mixed_sources(spark, docs, scratch)
    assert mixed.columns == docs.columns
    words = Counter()
    for row in mixed.collect():
        words[row["source"]] += len(row["text"].split())
    total = sum(len(text.split()) for _, text, _ in rows)
    assert all(abs(words[source] - total * weight / 6) <= 10 for source, weight in zip("abc", (1, 2, 3)))


def test_benchmark_passages_go_and_other_columns_pass_unchanged(spark, scratch):
    """Every stage meets columns named like those that the stages add themselves."""
    passage = " ".join(f"question{i} asks" for i in range(12))
    spark.createDataFrame([("b1", passage), ("b2", None)], "item_id string, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(os.path.join(scratch, "labels.parquet"))
    texts = {1: TEXT, 2: f"before {passage} after", 3: " ".join(f"word{i}" for i in range(900)) + " " + passage, 4: None, 5: "", 6: "short"}
    names = ["doc", "id", "text_hash", "found", "rows", "copies", "col", "_found", "_text_hash", "_copy", "bad_id", "size", "key"]
    docs = (spark.createDataFrame([(i, t, "en", "a") for i, t in texts.items()], "doc_id long, text string, lang string, source string")
            .select("*", *[F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names]))
    assert sorted(r["doc_id"] for r in corpus_pipeline.without_benchmarks(spark, docs, scratch).collect()) == [1, 3, 4, 5, 6]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names)
    placed = corpus_pipeline.sharded(spark, docs.union(docs), scratch).collect()
    assert sorted(r["doc_id"] for r in placed) == sorted([*texts] * 2)
