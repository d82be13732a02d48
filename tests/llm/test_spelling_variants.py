"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from placegraph.llm.spelling_variants import near_words, spelling_variants, word_counts


def one_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words():
    """Words of few letters with many neighbours, some of one letter only, accented or very long; made up for the test."""
    draw = random.Random(4)
    words = {"".join(draw.choices("aeñtzó", k=draw.randint(6, 9))) for _ in range(150)}
    for word in sorted(words)[:100]:
        at = draw.randrange(len(word))
        words |= {word[:at] + word[at + 1:], word[:at] + draw.choice("aeñxé") + word[at:], word[:at] + "t" + word[at + 1:]}
    return sorted(w for w in words if len(w) >= 6) + ["e" * n for n in (6, 7, 31, 32, 33, 3000, 3001)]


@pytest.mark.parametrize("block_words", [20, 1 << 16])
def test_near_words_match_all_pairs(spark, block_words):
    words = {w: 1 + i % 7 for i, w in enumerate(made_up_words())}
    want = {}
    for word in words:
        near = [w for w in words if one_apart(word, w)]
        if near:
            best = min(near, key=lambda w: (-words[w], w))
            want[word] = (len(near), best, words[best])
    found = near_words(spark.createDataFrame(list(words.items()), "word string, n long"), 6, block_words).collect()
    assert len(found) == len(want) and {r[0]: tuple(r[1:]) for r in found} == want


def test_roots_end_chains_of_forms(spark):
    counts = {"variation": 2000, "variaton": 150, "varaton": 12, "varatn": 1, "differing": 9, "diffeering": 1, "unrelated": 5, "short": 900, "shorts": 1}
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), least_length=6, least_count=1)
    assert {r["word"]: (r["form"], r["root"], r["n_near"], r["form_n"]) for r in found.collect()} == {
        "variation": (None, "variation", 1, None), "variaton": ("variation", "variation", 2, 2000), "varaton": ("variaton", "variation", 2, 150),
        "varatn": ("varaton", "variation", 1, 12), "differing": (None, "differing", 1, None), "diffeering": (None, "diffeering", 1, None),
        "unrelated": (None, "unrelated", 0, None), "shorts": (None, "shorts", 0, None)}


def test_word_counts_take_whole_runs(spark):
    texts = [None, "", "Über ÜBER a1b, Straße-straße × ÿ 日本", "über " * 300_000]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    want = Counter(["Über", "Über", "a", "b", "straße", "straße", "×", "ÿ"])
    assert {r["word"]: r["n"] for r in word_counts(docs).collect()} == dict(want) | {"über": 300_000}
    assert {r["word"] for r in word_counts(docs, 5).collect()} == {"straße"}


def test_no_words_give_no_rows(spark):
    none = word_counts(spark.createDataFrame([], "text string"))
    assert spelling_variants(none).count() == 0
