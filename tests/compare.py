"""Comparing a Spark result with rows from DuckDB, as multisets."""

from __future__ import annotations

import datetime as dt
from collections import Counter


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in (tuple(r) if not isinstance(r, tuple) else r)) for r in rows)


def assert_same_rows(spark_df, duck_rows):
    got = as_bag(spark_df.collect())
    want = as_bag(duck_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:2]}, unexpected {list(extra)[:2]}"
    )
