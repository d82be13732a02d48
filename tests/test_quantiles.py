"""Exact n+1 quartiles and distributed row numbers against NumPy / pandas."""

import numpy as np
import pandas as pd

from placegraph.operators.quantiles import n_plus_1_quartiles


def _values():
    rng = np.random.default_rng(3)
    rows, i = [], 0
    # 'hot' holds most rows and many repeats; 'one' a single value; 'two' two values
    for v in np.concatenate([rng.normal(size=3000), np.full(2000, 5.0)]):
        rows.append(("hot", float(v), i)); i += 1
    rows.append(("one", 7.0, i)); i += 1
    rows += [("two", 1.0, i), ("two", 3.0, i + 1)]; i += 2
    for v in rng.exponential(size=37):
        rows.append(("tail", float(v), i)); i += 1
    rows.append(("tail", float("nan"), i))
    return rows


def test_matches_weibull_percentiles(spark):
    rows = _values()
    df = spark.createDataFrame(rows, "property string, value double, line_id bigint")
    got = {r.property: (r.n, r.q1, r.q3) for r in n_plus_1_quartiles(df, partitions=7).collect()}
    pdf = pd.DataFrame(rows, columns=["property", "value", "line_id"]).dropna()
    for prop, g in pdf.groupby("property"):
        v = np.sort(g["value"].to_numpy())
        q1, q3 = np.percentile(v, [25, 75], method="weibull")
        n, a, b = got[prop]
        assert n == len(v)
        assert abs(a - q1) < 1e-9 and abs(b - q3) < 1e-9, prop
