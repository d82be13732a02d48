"""Each query with reference SQL returns the same rows as the SQL run by DuckDB."""

import pytest

from oracle_compare import diff, duck, rows_of_duck, rows_of_spark
from placegraph.plans import jobs as J
from placegraph.plans import queries as Q
from placegraph.plans.reference_sql import ORACLE_SQL

QUERY_FUNCTIONS = {name: getattr(Q, name, None) or getattr(J, name) for name in ORACLE_SQL}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, sf001, name):
    df = QUERY_FUNCTIONS[name](spark, sf001)
    cols = df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_duck(duck(sf001), ORACLE_SQL[name], cols)
    assert got == want, diff(got, want)
