"""Identity resolution against a union-find on invented customer rows."""

from pyspark.sql import functions as F

from tsumiki.operators import components
from tsumiki.operators.components import connected_components
from tsumiki.sources.tables import CUSTOMERS

# (customer, guid, line_id); made-up account ids for the test
ROWS = [
    ("c05", "g1", None), ("c03", "g1", "L1"),      # c05 - c03 share a uuid
    ("c09", None, "L1"), ("c09", None, "L1"),      # c09 joins them by messenger id; a copied row
    ("c01", "g2", "L2"), ("c12", "g3", "L2"),      # a second group
    ("c20", "g3", None), ("c08", "g4", "L3"),      # c20 reaches c01 through c12
    ("c30", "g5", "L4"), ("c31", "g6", "L5"),      # separate, unlinked codes
    ("c40", None, None),                           # no ids at all
    (" c05", "g9", None),                          # padded code: its own code, not c05
]


def union_find(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_value = {}
    for code, guid, line_id in rows:
        find(code)
        for key in (("g", guid), ("l", line_id)):
            if key[1] is not None:
                by_value.setdefault(key, []).append(code)
    for codes in by_value.values():
        for other in codes[1:]:
            union(codes[0], other)
    groups = {}
    for code in parent:
        groups.setdefault(find(code), set()).add(code)
    return {code: (min(groups[find(code)]), len(groups[find(code)])) for code in parent}


def test_links_of_a_hub_spread_over_tasks(spark):
    star = spark.range(1, 100_001).select(F.col("id").alias("u"), F.lit(0).cast("long").alias("v"))
    assert components._hubs(star, 100_000) == [0]
    both = components._both_ways(star)
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    # as with tables too large to broadcast or to put together in one task
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = components._with_smallest(both.where("v > u"), smallest, [0]).groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(joined) == 8 and max(r["count"] for r in joined) < 25_000
    found = connected_components(star.withColumnsRenamed({"u": "src", "v": "dst"}))
    assert found.where("component = 0").count() == found.count() == 100_001


def test_hubs_with_binary_keys(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_LINKS", 5)
    links = [(b"hub", bytes([200, i])) for i in range(40)] + [(b"zz", bytes([200, i])) for i in range(0, 40, 2)] + [(b"a", b"b"), (b"b", b"c"), (None, b"a")]
    found = {bytes(r[0]): bytes(r[1]) for r in connected_components(spark.createDataFrame(links, "src binary, dst binary")).collect()}
    assert found == {n: b"hub" for link in links[:60] for n in link} | {n: b"a" for n in (b"a", b"b", b"c")}
