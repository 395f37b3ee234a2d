"""Comparison helpers: a Spark result against DuckDB rows, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from importlib import resources


def read_sql(module: str, name: str) -> str:
    return resources.files(module).joinpath(name).read_text()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(actual: Counter, expected: Counter, limit: int = 5) -> None:
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:limit]}; "
        f"extra {sum(extra.values())} e.g. {list(extra)[:limit]}"
    )
