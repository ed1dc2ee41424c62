import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def frame(spark: SparkSession, schema: T.StructType, rows: list[dict]) -> DataFrame:
    """A DataFrame of ``schema`` from dicts; missing fields are null."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def canonical(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_as_sql(df: DataFrame, con, sql: str) -> None:
    """``df`` holds the same rows (as a multiset) and column names as ``sql`` in DuckDB."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = canonical(res.fetchall())
    got = canonical(df.collect())
    assert df.columns == names
    assert len(got) == len(expected)
    assert got == expected


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def by_key(df: DataFrame, key: str = "customer") -> dict:
    return {r[key]: r.asDict() for r in df.collect()}
