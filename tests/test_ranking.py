"""Distributed ranking helpers against brute force on rows the test builds (one hot group, nulls, ties)."""

from pyspark.sql import functions as F

from tsumiki.operators.ranking import rows_worse, spread_row_number


def _rows(spark):
    hot = [("hot", i % 37, i) for i in range(3000)]
    small = [("a", 5, 10001), ("a", 5, 10002), ("a", 1, 10003), ("b", None, 10004), (None, 2, 10005), (None, 2, 10006),
             (None, None, 10007)]
    return spark.createDataFrame(hot + small, "g string, v int, k int")


def test_spread_row_number_equals_row_number(spark):
    df = _rows(spark)
    got = {r["k"]: r["row_no"] for r in spread_row_number(df, ["g"], ["v", "k"], partitions=7).collect()}
    by_group = {}
    for r in df.collect():
        by_group.setdefault(r["g"], []).append(r)
    for rows in by_group.values():
        ordered = sorted(rows, key=lambda r: ((r["v"] is not None, r["v"] or 0), r["k"]))
        for pos, r in enumerate(ordered, start=1):
            assert got[r["k"]] == pos


def test_rows_worse_counts_strictly_worse_rows(spark):
    df = _rows(spark).select("k", F.col("v").alias("value"))
    values = [r["value"] for r in df.collect()]
    for larger_is_worse in (True, False):
        got = {r["k"]: r["value_worse"] for r in rows_worse(df, "value", larger_is_worse, partitions=5).collect()}
        assert {r["k"]: r["value_rows"] for r in rows_worse(df, "value", larger_is_worse).collect()}[10001] == len(values)
        for r in df.collect():
            v = r["value"]
            if v is None:
                expected = 0
            else:
                expected = sum(1 for u in values if u is None or (u > v if larger_is_worse else u < v))
            assert got[r["k"]] == expected
