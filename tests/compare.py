"""Order-insensitive comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def assert_same_rows(spark_df, con, sql):
    cols, expected = rows_of_duck(con, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = rows_of_spark(spark_df)
    cg, ce = Counter(got), Counter(expected)
    missing = list((ce - cg).elements())[:5]
    extra = list((cg - ce).elements())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra} ({len(got)} vs {len(expected)})"
    return len(got)
