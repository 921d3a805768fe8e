"""Each job stated in DuckDB SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from compare import diff, duck_connection
from marketmood.plans import charts, history, topics
from marketmood.streaming import jobs
from marketmood.plans.duckdb_sql import DUCKDB_SQL


def job(name):
    for module in (history, charts, topics):
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    fn = getattr(jobs, f"{name}_query", None)
    if fn is not None:
        return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    got = [tuple(r) for r in job(name)(spark, base).collect()]
    want = duck_connection(base).sql(DUCKDB_SQL[name]).fetchall()
    only_spark, only_duck = diff(got, want)
    assert not only_spark and not only_duck, (list(only_spark.items())[:3], list(only_duck.items())[:3])
