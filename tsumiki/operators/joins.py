"""Join strategies used by the operators.

* Dimension tables of bounded size (the product master) are broadcast, but
  only after counting them: above the bound the join falls back to a shuffle.
* Joins whose key can be null on most rows (a subscription code on ordinary
  lines) spread the null-key rows by a second key, because every null key
  would otherwise hash to the same reducer.
* Joins of the fact table on the customer code face one account holding a
  large share of lines; adaptive execution splits such skewed partitions, and
  known hot keys can also be salted with a deterministic salt (``salted_join``),
  so that a lost executor recomputes exactly the same split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every executor, by the optimizer's size estimate.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df``.

    For a scan followed by filters and projections this is bounded by the
    scanned files' size, so it never understates a dimension read from disk.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its size estimate is at most ``max_bytes``.

    Above the bound the join stays a shuffle join. The check costs no job: it
    reads the plan statistics, not the data.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def join_nullable_key(left: DataFrame, right: DataFrame, key: str, spread_of: list[str], spread: int = 1024) -> DataFrame:
    """Left join on ``key`` that spreads rows with a null key over tasks.

    Null-key rows match nothing. They carry a hash of their ``spread_of``
    columns as a second key, so a recomputed partition places them alike.
    """
    part = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*spread_of), F.lit(spread))).otherwise(F.lit(0).cast("long"))
    joined = left.withColumn("_spread", part).join(right.withColumn("_spread", F.lit(0).cast("long")), [key, "_spread"], "left")
    return joined.drop("_spread")


def salted_join(big: DataFrame, small: DataFrame, key: str, hot_keys: list, salts: int,
                salt_of: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``key`` that spreads each hot key of ``big`` over ``salts`` tasks.

    ``small`` rows of a hot key are copied once per salt; all other rows carry
    salt 0. The salt of a ``big`` row is a hash of its ``salt_of`` columns,
    so a recomputed partition lands in the same place as the first attempt.
    """
    if not hot_keys or salts <= 1:
        return big.join(small, key, how)
    hot = F.col(key).isin(*hot_keys)
    big_s = big.withColumn("_salt", F.when(hot, F.pmod(F.xxhash64(*salt_of), F.lit(salts))).otherwise(0))
    small_s = small.withColumn(
        "_salt", F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))))
    return big_s.join(small_s, [key, "_salt"], how).drop("_salt")
