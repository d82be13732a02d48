"""Pair counts and agreement of clusterings against counting over all pairs."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from placegraph.operators.evaluate import evaluation_table, rand_index_notebook, run_agreement


@pytest.fixture(scope="module")
def members():
    draw = random.Random(12)
    return {run: {i: (draw.randrange(k), draw.choice("xyz")) for i in range(60)} for run, k in (("few", 2), ("many", 7))} | {"single": {1: (4, "x")}}


@pytest.fixture(scope="module")
def cells(spark, members):
    rows = [(run, c, name, n) for run, of in members.items() for (c, name), n in Counter(of.values()).items()]
    return spark.createDataFrame(rows, "run_id string, cluster_id bigint, class string, n bigint")


def mutual_information(pairs):
    """Mutual information of two labels over the mean of their entropies."""
    n, both = len(pairs), Counter(pairs)
    a, b = Counter(x for x, _ in pairs), Counter(y for _, y in pairs)
    shared = sum(m / n * math.log(m * n / (a[x] * b[y])) for (x, y), m in both.items())
    entropies = [-sum(m / n * math.log(m / n) for m in side.values()) for side in (a, b)]
    return 2 * shared / sum(entropies) if sum(entropies) else None


def test_scores_match_pair_counts(members, cells):
    found = {(r.run_id, r.metric): r.value for r in evaluation_table(cells).collect()}
    assert len(found) == 4 * len(members)
    for run in ("few", "many"):
        of = list(members[run].values())
        same = Counter((a[0] == b[0], a[1] == b[1]) for a, b in combinations(of, 2))
        precision, recall = same[True, True] / (same[True, True] + same[True, False]), same[True, True] / (same[True, True] + same[False, True])
        most = sum(max(Counter(name for c, name in of if c == cluster).values()) for cluster in {c for c, _ in of})
        assert found[run, "purity"] == pytest.approx(most / len(of))
        assert found[run, "nmi"] == pytest.approx(mutual_information(of))
        assert found[run, "rand_index"] == pytest.approx((same[True, True] + same[False, False]) / same.total())
        assert found[run, "f_measure"] == pytest.approx(3.25 * precision * recall / (2.25 * precision + recall))
    assert found["single", "purity"] == 1.0 and found["single", "rand_index"] is None and found["single", "f_measure"] is None


def test_majority_pair_counts(members, cells):
    found = {r.run_id: r for r in rand_index_notebook(cells).collect()}
    for run in ("few", "many"):
        of = list(members[run].values())
        major = {c: min(Counter(name for k, name in of if k == c).items(), key=lambda e: (-e[1], e[0]))[0] for c, _ in of}
        counts = Counter()
        for a, b in combinations(sorted(of), 2):
            if a[0] == b[0]:
                counts["tp" if a[1] == b[1] else "fp"] += 1
            elif a[1] == b[1]:
                counts["fn" if major[a[0]] == a[1] else "rest"] += 1
        r, tn = found[run], counts["rest"] - counts["fn"]
        assert (r.tp, r.fp, r.fn, r.tn) == (counts["tp"], counts["fp"], counts["fn"], tn)
        assert r.rand_index == pytest.approx((r.tp + tn) / (r.tp + tn + r.fp + r.fn))


def test_agreement_of_runs(spark, members):
    rows = [(run, c, i) for run, of in members.items() for i, (c, _) in of.items()]
    # POI 0 has two clusters in one run; one run holds noise only
    results = spark.createDataFrame(rows + rows[:9] + [("few", 99, 0), ("noise", None, 1)], "run_id string, cluster_id bigint, poi_id bigint")
    found = {(r.run_a, r.run_b): (r.n, r.nmi) for r in run_agreement(results).collect()}
    assert set(found) == set(combinations(["few", "many", "noise", "single"], 2))
    both = [(members["few"][i][0], members["many"][i][0]) for i in range(1, 60)]
    assert found["few", "many"] == (59, pytest.approx(mutual_information(both)))
    assert found["few", "single"] == (1, None) and found["few", "noise"] == (0, None)
