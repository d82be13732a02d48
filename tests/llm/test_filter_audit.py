"""The filter audit against filtering lists of documents in every order."""

import re
from itertools import permutations

from placegraph.llm.filter_audit import adjacent_swaps, filter_steps


def test_swaps_reach_all_orders():
    for n in range(6):
        order, seen = list(range(n)), {tuple(range(n))}
        for at in adjacent_swaps(n):
            order[at:at + 2] = order[at + 1], order[at]
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert len(seen) == len(list(permutations(range(n))))


def failures(text, earlier):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    return {name for name, fails in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)), "E": text in earlier}.items() if fails}


def test_steps_match_filtering_in_every_order(spark, texts):
    fresh = {i: " ".join(f"w{i}x{j}" for j in range(240)) for i in range(100, 112)}
    texts = texts | fresh | {120: fresh[100], 121: fresh[101] + " 5%", 122: fresh[102].upper(), 123: fresh[103].upper() + " $", 124: fresh[100]}
    langs = {i: (None, "", "en", "de")[i % 4] for i in texts}
    labels = {i: (i % 2, i % 3 == 0) for i in texts if i % 5}
    docs = spark.createDataFrame([(i, t, langs[i], 7) for i, t in texts.items()], "doc_id long, text string, lang string, mask int").repartition(3)
    labelled = spark.createDataFrame([(i, q, int(t)) for i, (q, t) in labels.items()] + [(101, None, None), (9999, 1, 1)], "doc_id long, quality int, toxic int")
    judged, seen = {}, set()
    for i in sorted(texts):
        judged.setdefault(langs[i] or "", []).append((failures(texts[i] or "", seen), *labels.get(i, (0, False))))
        seen.add(texts[i] or "")
    want, removed = {}, {}
    for part, documents in judged.items():
        for order in map("".join, permutations("ABCDE")):
            left = documents
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                removed[part, name] = removed.get((part, name), 0) + len(gone)
                want[part, order, step] = (len(left), len(gone), sum(name in d[0] for d in documents) - len(gone), sum(d[0] == {name} for d in documents),
                                           sum(d[1] for d in gone), sum(d[2] for d in gone))
    found = {tuple(r[:3]): tuple(r[3:]) for r in filter_steps(docs, labelled).collect()}
    assert found == {key: (*value, removed[key[0], key[1][key[2] - 1]]) for key, value in want.items()}


def test_rows_that_repeat_and_rows_without_id(spark):
    text = " ".join(f"word{j}" for j in range(300))
    docs = spark.createDataFrame([(5, text, "en"), (5, text, "en"), (None, text, "en"), (None, "other " + text, "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = filter_steps(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first["kept"], first["removed"]) == (2, 2)
    assert filter_steps(docs.limit(0), labels).count() == 0
