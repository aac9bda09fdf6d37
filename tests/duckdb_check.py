"""Comparison of a Spark result with a DuckDB query stating the expected rows."""

import datetime as dt
import math

SPARK_TO_DUCK = {
    "bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "double": "DOUBLE",
    "boolean": "BOOLEAN", "timestamp_ntz": "TIMESTAMP", "date": "DATE",
}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return tuple((v is None, type(v).__name__, f"{v:.4f}" if isinstance(v, float) else str(v))
                 for v in row)


def _same(g, e):
    if len(g) != len(e):
        return False
    for a, b in zip(g, e):
        if isinstance(a, float) and isinstance(b, (float, int)):
            if not math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif a != b:
            return False
    return True


def compare(df, con, sql, check_types=True):
    """Assert that the Spark DataFrame and the DuckDB query give the same rows."""
    rel = con.sql(sql)
    duck_cols = list(rel.columns)
    assert df.columns == duck_cols, (df.columns, duck_cols)
    if check_types:
        for f, dtype in zip(df.schema.fields, rel.types):
            want = SPARK_TO_DUCK.get(f.dataType.simpleString())
            if want:
                assert str(dtype) == want, (f.name, f.dataType.simpleString(), str(dtype))
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert _same(g, e), (g, e)
    return len(got)
