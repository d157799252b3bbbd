"""Row normalisation for comparing Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def norm(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if isinstance(value, Decimal):
        return round(float(value), digits)
    if isinstance(value, int):
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v, digits) for v in value)
    return value


def normalise_rows(rows, digits: int = 6):
    out = [tuple(norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=repr)


def duck_rows(sql: str, tables_dir: str, tables: list[str]):
    import duckdb
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


TABLES = ["image_files", "image_features", "model_predictions", "photo_files",
          "class_index", "encoder_weights"]


def assert_same_rows(spark_df, sql: str, tables_dir: str, digits: int = 6):
    columns, expected = duck_rows(sql, tables_dir, TABLES)
    got = spark_df.collect()
    assert list(spark_df.columns) == list(columns), (spark_df.columns, columns)
    a, b = normalise_rows(got, digits), normalise_rows(expected, digits)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    for x, y in zip(a, b):
        assert x == y, f"\nspark: {str(x)[:400]}\nsql:   {str(y)[:400]}"
