"""Every query that has a SQL statement of its result is checked against DuckDB.

A query function ``name`` in a ``sightline.plans`` module is paired with the
module constant ``NAME_SQL``.  Both run on the smallest scale and on the odd
copy of the tables (nulls, repeated rows, repeated keys).
"""

import importlib
import pkgutil

import pytest

import sightline.plans
from conftest import data_dirs
from compare_frames import assert_same_rows, duckdb_result


def _pairs():
    out = []
    for info in pkgutil.iter_modules(sightline.plans.__path__):
        mod = importlib.import_module(f"sightline.plans.{info.name}")
        for name in dir(mod):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            fn = getattr(mod, name)
            if callable(fn) and isinstance(sql, str) and not name.startswith("_"):
                out.append((f"{info.name}.{name}", fn, sql))
    return sorted(out, key=lambda t: t[0])


PAIRS = _pairs()


@pytest.mark.parametrize("data_dir", data_dirs(), ids=lambda d: d.rstrip("/").split("/")[-1])
@pytest.mark.parametrize("label,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, data_dir, label, fn, sql):
    got = fn(spark, data_dir).toPandas()
    want = duckdb_result(data_dir, sql)
    assert_same_rows(got, want, label)
