import datetime

import duckdb

TABLES = ["user_visit_action", "user_info", "city_info", "product_info", "ad_lines", "blacklist",
          "blacklist_requests", "tracked_actions"]


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def assert_same(df, sql: str, base: str):
    rel = duck(base).sql(sql)
    expected = rows_of(rel.fetchall())
    actual = rows_of(df.collect())
    assert list(df.columns) == list(rel.columns)
    assert len(actual) == len(expected)
    assert actual == expected
