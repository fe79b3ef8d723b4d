"""Helpers to check reports against DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal

from mavuno.sources.tables import SCHEMAS, table_path


def duckdb_connect(data_dir: str):
    """A DuckDB connection with one view per table of ``data_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb_connect(data_dir)
    try:
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def normalise(v):
    """Comparable form of one value: decimals exact, floats as decimals of six places, datetimes naive."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return decimal.Decimal(repr(round(v, 6)))
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def as_bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalised tuples (order-insensitive, duplicates kept)."""
    out = [tuple(normalise(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def diff_rows(spark_rows, sql_rows, limit: int = 5) -> str:
    """Empty string when both bags agree; otherwise a short description of the difference."""
    a, b = as_bag(spark_rows), as_bag(sql_rows)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark {len(a)} rows, sql {len(b)} rows; only spark: {only_a}; only sql: {only_b}"


def most_rows_out(df, operator: str) -> int:
    """The largest number of rows that an operator whose class name ends in ``operator`` put out when ``df`` was collected."""

    def most(plan) -> int:
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return most(plan.executedPlan())
        if kind.endswith("QueryStageExec"):
            return most(plan.plan())
        below = plan.children()
        rows = plan.metrics().apply("numOutputRows").value() if kind.endswith(operator) else 0
        return max([rows, *(most(below.apply(i)) for i in range(below.size()))])

    return most(df._jdf.queryExecution().executedPlan())
