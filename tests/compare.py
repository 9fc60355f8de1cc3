"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime
import math

import duckdb

TABLES = [
    "digest_lines", "advisory_lines", "tree_lines", "commit_log", "release_tags", "fix_ledger",
    "cve_ledger", "review_decisions", "cve_resolutions", "config_files", "config_values",
]


def duckdb_rows(root, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 6)) if not math.isnan(v) else ("nan",)
    if isinstance(v, (list, tuple)):
        return ("l",) + tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return ("v", v)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_rows, duck_rows):
    a, b = normalise(spark_rows), normalise(duck_rows)
    assert len(a) == len(b), f"{len(a)} Spark rows vs {len(b)} SQL rows"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
