"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(root)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}')")
    return con


def canonical(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, canonical(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, canonical(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(canonical(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return canonical(v.tolist(), digits)
    return v


def rows_of_spark(df, digits: int = 9) -> Counter:
    return Counter(tuple(canonical(x, digits) for x in row) for row in df.collect())


def rows_of_sql(con, sql: str, digits: int = 9) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(canonical(x, digits) for x in row) for row in cur.fetchall())


def compare(df, con, sql: str, digits: int = 9) -> list[str]:
    """Differences between the DataFrame and the SQL result; empty when they agree."""
    names, expected = rows_of_sql(con, sql, digits)
    problems = []
    if [n.lower() for n in names] != [c.lower() for c in df.columns]:
        problems.append(f"columns {df.columns} != {names}")
    got = rows_of_spark(df, digits)
    if got != expected:
        missing = expected - got
        extra = got - expected
        problems.append(f"{sum(got.values())} rows vs {sum(expected.values())} expected; "
                        f"missing {len(missing)} e.g. {list(missing)[:3]}; extra {len(extra)} e.g. {list(extra)[:3]}")
    return problems
