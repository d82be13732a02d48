"""Operators that learn or approximate: accuracy, recall and defined results of odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from placegraph.llm import language, neighbours, quality

SAMPLES = {"en": "the and of with that this house which there would people time", "de": "der und die mit nicht eine haus welche dort würde menschen zeit"}


def test_languages_are_told_on_unseen_mixtures(spark):
    draw = random.Random(1)
    rows = [(i, lang, " ".join(draw.choices(SAMPLES[lang].split(), k=12)).title()) for i in range(200) for lang in SAMPLES]
    docs = spark.createDataFrame([(2 * i + (lang == "de"), lang, t) for i, lang, t in rows], "doc_id long, lang string, text string")
    model = language.train(docs.where("doc_id % 3 != 0"))
    found = docs.where("doc_id % 3 = 0").select("lang", language.language_of(model, F.col("text")).alias("p")).collect()
    assert all(r["lang"] == r["p"]["lang"] and 0 <= r["p"]["score"] <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !!",), ("²³",)], "text string").select(language.language_of(model, F.col("text")).alias("p"))
    assert {r["p"]["lang"] for r in odd.collect()} == {"und"}
    nothing = language.train(docs.limit(0))
    assert docs.limit(1).select(language.language_of(nothing, F.col("text"))["lang"]).first()[0] == "und"


def test_forward_pass_sums_all_segmentations():
    model = language.LanguageModel(["x"], {"▁a": 2, "▁": 3, "a": 4, "ab": 5, "b": 6}, np.array([[0], [1e-7], [.3], [.1], [.2], [.15], [.05]]))
    want = .3 * .05 + .1 * .2 * .05 + .1 * .15  # ▁a b, ▁ a b, ▁ ab
    assert np.isclose(model.word_scores(["ab"])[0, 0], np.log(want))


def test_quality_separates_prose_from_junk(spark, texts):
    draw = random.Random(2)
    words = "stone river light over green house walks slowly bright".split()
    rows = [(i, i % 2, " ".join(draw.choices(words, k=40)) if i % 2 else "$$$ 12 !!" * draw.randint(1, 30)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, quality int, text string").withColumn("statistics", quality.statistics_of(F.col("text"))).cache()
    model = quality.train(table.where("doc_id % 4 < 2"))
    scored = table.where("doc_id % 4 >= 2").select("quality", quality.quality_score(model, F.col("statistics")).alias("score")).collect()
    assert all((r["score"] >= 0.7) == bool(r["quality"]) for r in scored)
    odd = spark.createDataFrame(list(texts.items()), "doc_id long, text string").select(quality.quality_score(model, quality.statistics_of(F.col("text"))).alias("s"))
    assert all(0 <= r["s"] <= 1 for r in odd.collect())
    assert quality.train(table.limit(0)).scores(np.zeros((1, quality.N_STATISTICS)))[0] == 0.5


def test_isotonic_curve_rises_and_keeps_the_mean():
    labels, counts = np.array([0.1, 0.5, 0.3, 0.2, 0.9]), np.array([1, 2, 2, 1, 4])
    curve = quality.isotonic(labels, counts)
    assert (np.diff(curve) >= 0).all() and np.isclose(curve @ counts, labels @ counts)


def test_neighbours_reach_recall_across_blocks_and_skip_unusable_vectors(spark):
    vectors = np.random.default_rng(4).normal(size=(600, 32))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [0.0] * 32), (1100, [float("nan")] * 32), (1150, [None] + [1.0] * 31), (0, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0, block_rows=200).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 600, 50):
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        score = unit @ unit[q]
        score[q] = -2
        assert [m[0] for m in mine] == [1, 2, 3, 4, 5] and np.allclose([m[2] for m in mine], score[[m[1] for m in mine]])
        hits += len({m[1] for m in mine} & set(np.argsort(-score)[:5].tolist()))
    assert len(found) == 60 and hits >= 54


def test_neighbours_are_exact_whatever_the_vectors(spark):
    draw = np.random.default_rng(8)
    kinds = {"no structure": draw.normal(size=(900, 256)), "clusters": draw.normal(size=(9, 16))[np.arange(900) % 9] + 0.2 * draw.normal(size=(900, 16)),
             "copies": np.repeat(draw.normal(size=(30, 16)), 30, axis=0), "opposites": np.concatenate([v := draw.normal(size=(450, 16)), -v])}
    for name, vectors in kinds.items():
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        found = neighbours.nearest(table, F.col("vec_id") % 50 == 0, block_rows=500).orderBy("query_id", "rank").collect()
        unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        for q in range(0, 900, 50):
            score = np.round(unit @ unit[q], 12)
            score[q] = -2
            assert [r["vec_id"] for r in found if r["query_id"] == q] == np.lexsort((np.arange(900), -score))[:5].tolist(), name


def test_small_tables_give_every_query_as_many_neighbours_as_there_are(spark):
    for n in (3, 8):
        rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(n).normal(size=(n, 32)))]
        found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True)).collect()
        for q in range(n):
            mine = [r for r in found if r["query_id"] == q]
            assert sorted(r["rank"] for r in mine) == list(range(1, min(5, n - 1) + 1))
            assert q not in {r["vec_id"] for r in mine} and len({r["vec_id"] for r in mine}) == len(mine)
