import random

import pytest

WORDS = "the of and stone river light over green house walks slowly bright under seven kings paper window".split()


@pytest.fixture()
def texts():
    """Made-up texts with null, empty, repeated, long and odd members, by document id."""
    draw = random.Random(3)
    found = {i: " ".join(draw.choices(WORDS, k=draw.randint(1, 80))) + "." for i in range(40)}
    found |= {40: None, 41: "", 42: "  \n\t ", 43: found[1], 44: found[1], 45: found[2] + " end", 46: "..., !!", 47: "Ünïcode Ñandú ß 日本語 😀",
              48: " ".join(draw.choices(WORDS, k=30_000)), 49: "x" * 5000}
    return found


@pytest.fixture()
def docs(spark, texts):
    """The texts as documents, with null columns, a hot source and extra columns of common names."""
    rows = [(i, t, "en" if i % 3 else None, "hot" if i % 2 else (f"s{i % 5}" if i % 4 else None), i) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int").repartition(5)
