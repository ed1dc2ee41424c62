"""Connected components of a link table, in a number of passes logarithmic in the longest path.

Each pass applies two steps to the links (u, v), which never grow in number
by more than the nodes they touch:

* *large step*: every node hands its larger neighbours to its smallest one;
* *small step*: every node hands its smaller neighbours (and itself) to the
  smallest of them.

Both keep the components as they are and bend every tree towards a star
around its smallest node, so that paths halve with each pass. The loop ends
when a pass changes nothing; there is no bound on the passes.

Nodes with a large share of all links are spread over tasks, and small link
tables use few tasks, whose shuffles leave few files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsumiki.operators.joins import salted_join
from tsumiki.session import checkpoint_root

#: Links for one task; a node is a hub if it has more, and more than one in ``HUB_SHARE`` of all.
TASK_LINKS, HUB_SHARE = 10_000, 64
#: Tasks that the links of a hub are spread over.
SALTS = 64


def connected_components(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row (node, component) for every node that has a link to another node.

    ``component`` is the smallest node reachable. Links with a null end and
    links from a node to itself are ignored; direction and repeats do not
    matter. Each pass is stored in the session's checkpoint folder, so a lost
    executor costs one pass at most; the one before is deleted then.
    """
    spark = links.sparkSession
    folder, number, seen = f"{checkpoint_root(spark)}/components-{uuid.uuid4()}", 0, None
    edges = _distinct_pairs(links.select(F.col(src).alias("u"), F.col(dst).alias("v")))
    while True:
        edges.write.parquet(f"{folder}/{number}")
        edges = spark.read.parquet(f"{folder}/{number}")
        if number:
            _delete(spark, f"{folder}/{number - 1}")
        now = _state(edges)
        if now == seen or not now[0]:
            break
        seen, number = now, number + 1
        hubs = _hubs(edges, now[0])
        edges = _small_step(_large_step(edges, now[0], hubs), now[0], hubs)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _delete(spark, path: str) -> None:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Each link once, with the larger end first."""
    return (pairs.where(F.col("u") != F.col("v"))
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def _state(edges: DataFrame) -> tuple:
    """A digest of the link set, its size first: equal before and after a pass only if the pass changed nothing."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")),
                    F.bit_xor(F.xxhash64("v", "u"))).first()
    return tuple(row)


def _few_tasks(df: DataFrame, links: int) -> DataFrame:
    """``df`` in as many partitions as that many links need, if the session's number is larger."""
    tasks = -(-links // TASK_LINKS)
    return df.coalesce(tasks) if tasks < int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _hubs(edges: DataFrame, links: int) -> list:
    """The nodes with very many links: fewer than twice ``HUB_SHARE``."""
    degree = _both_ways(edges).groupBy("u").agg(F.count(F.lit(1)).alias("n"))
    return [r[0] for r in degree.where(F.col("n") > max(TASK_LINKS, links / HUB_SHARE)).select("u").collect()]


def _with_smallest(pairs: DataFrame, smallest: DataFrame, hubs: list) -> DataFrame:
    """``pairs`` (u, v) with the smallest neighbour ``m`` of u; the pairs of a hub meet it in many tasks."""
    return salted_join(pairs, smallest, "u", hubs, SALTS, ["v"])


def _large_step(edges: DataFrame, links: int, hubs: list) -> DataFrame:
    both = _both_ways(edges)
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    larger = _with_smallest(both.where(F.col("v") > F.col("u")), _few_tasks(smallest, links), hubs)
    return _few_tasks(_distinct_pairs(_few_tasks(larger, links).select(F.col("v").alias("u"), F.col("m").alias("v"))), links)


def _small_step(edges: DataFrame, links: int, hubs: list) -> DataFrame:
    # a node has no more links after the large step than before, so the same hubs are known
    smallest = _few_tasks(edges.groupBy("u").agg(F.min("v").alias("m")), links)
    moved = _few_tasks(_with_smallest(edges, smallest, hubs), links).where(F.col("v") != F.col("m"))
    pairs = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(smallest.select("u", F.col("m").alias("v")))
    return _few_tasks(_distinct_pairs(pairs), links)
