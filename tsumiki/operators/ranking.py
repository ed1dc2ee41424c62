"""Exact global ranking without a single-partition window.

``rows_worse`` counts, for every row, the rows whose value is strictly worse.
Rows are first folded to one row per distinct value, range-partitioned by
value (worst first, null the worst of all), and ranked inside each range; the
per-range totals, one row per partition, give each range its offset. No step
sorts the whole table in one task. The range-partitioned rows are checkpointed
(in the session's checkpoint folder) because Spark samples range bounds anew
each time a plan is evaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rows_worse(df: DataFrame, value: str, larger_is_worse: bool, partitions: int | None = None) -> DataFrame:
    """Adds ``{value}_worse``, the number of rows with a strictly worse value, and ``{value}_rows``.

    Null is worse than any value and equal to null. Equal values get equal
    counts.
    """
    key = F.col(value).desc_nulls_first() if larger_is_worse else F.col(value).asc_nulls_first()
    parts = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    # stored once: range bounds are sampled per evaluation, and both branches below must see the same ranges
    ranged = counts.repartitionByRange(parts, key).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_local", F.coalesce(F.sum("_n").over(local), F.lit(0)))
    # one row per range partition, so this window and broadcast stay tiny
    totals = ranged.groupBy("_part").agg(F.sum("_n").alias("_total"))
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_total").over(Window.partitionBy()).alias("_rows"))
    worse = (ranged.join(F.broadcast(offsets), "_part")
             .select(F.col(value).alias("_v"), (F.col("_offset") + F.col("_local")).cast("long").alias("_worse"),
                     F.col("_rows").cast("long").alias("_rows")))
    out = df.join(worse, df[value].eqNullSafe(worse["_v"]), "inner")
    return (out.drop("_v").withColumnRenamed("_worse", f"{value}_worse")
            .withColumnRenamed("_rows", f"{value}_rows"))


def spread_row_number(df: DataFrame, group: list[str], order: list[str], name: str = "row_no",
                      partitions: int | None = None) -> DataFrame:
    """``row_number()`` within ``group`` by ``order``, without sorting a whole group in one task.

    Rows are range-partitioned on (group, order), so a large group spans
    several ranges. Each range numbers its part of the group locally, and the
    group's row counts in the earlier ranges (a table of at most one row per
    range and group) give the offset. Null group values form a group of
    their own.
    """
    parts = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    keys = [F.col(c).asc_nulls_first() for c in [*group, *order]]
    # stored once: range bounds are sampled per evaluation, and both branches below must see the same ranges
    ranged = df.repartitionByRange(parts, *keys).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_part", *group).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    ranged = ranged.withColumn("_local", F.row_number().over(local))
    counts = ranged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(c).alias(f"_g_{c}") for c in group], F.col("_part").alias("_g_part"),
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    cond = ranged["_part"] == offsets["_g_part"]
    for c in group:
        cond = cond & ranged[c].eqNullSafe(offsets[f"_g_{c}"])
    out = ranged.join(offsets, cond, "inner")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_part", "_local", "_offset", "_g_part", *[f"_g_{c}" for c in group])


def exact_percentiles(df: DataFrame, group: list[str], value: str, percents: list[int], partitions: int | None = None) -> DataFrame:
    """Per ``group``, the value at position ceil(p * n / 100) of its sorted values, as ``p{percent}``; never interpolated.

    Values are folded to counts and range-partitioned on (group, value). Each
    range adds up the counts of its part of a group, and the group's counts in
    earlier ranges give the offset, so no task sorts a large group. Null values
    are left out. ``group`` columns hold no nulls.
    """
    parts = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    # stored once: range bounds are sampled per evaluation, and both branches below must see the same ranges
    ranged = counts.repartitionByRange(parts, *group, value).withColumn("_part", F.spark_partition_id()).checkpoint()
    up_to = Window.partitionBy("_part", *group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = ranged.groupBy("_part", *group).agg(F.sum("_n").alias("_total"))
    whole = Window.partitionBy(*group)
    offsets = totals.select(
        "_part", *group, F.sum("_total").over(whole).alias("_rows"),
        (F.sum("_total").over(whole.orderBy("_part")) - F.col("_total")).alias("_offset"))
    placed = (ranged.withColumn("_local", F.sum("_n").over(up_to)).join(offsets, ["_part", *group])
              .withColumn("_end", F.col("_offset") + F.col("_local")))

    def at(percent: int):
        place = F.floor((F.col("_rows") * percent + 99) / 100)
        return F.max(F.when((F.col("_end") - F.col("_n") < place) & (place <= F.col("_end")), F.col(value)))

    return placed.groupBy(*group).agg(*[at(p).alias(f"p{p}") for p in percents])
