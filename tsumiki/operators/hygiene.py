"""Input health checks: copies, orphans, late arrivals, a column profile and an account of all order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsumiki.config import DEFAULT, Config
from tsumiki.functions import expressions as E
from tsumiki.operators.joins import broadcast_if_small, join_nullable_key
from tsumiki.operators.orders import distinct_lines, priced


def duplicate_order_lines(order_lines: DataFrame) -> DataFrame:
    """Line ids delivered more than once, with their number of rows."""
    return (order_lines.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


def orphan_order_lines(order_lines: DataFrame, customers: DataFrame, goods_work: DataFrame) -> DataFrame:
    """Lines whose customer or SKU is missing from the masters (exact codes; null is an orphan)."""
    lines = distinct_lines(order_lines, ["customer", "goods"])
    known_c = customers.where(F.col("customer").isNotNull()).select("customer").distinct() \
        .withColumn("_known_customer", F.lit(True))
    known_g = goods_work.where(F.col("goods").isNotNull()).select("goods").distinct() \
        .withColumn("_known_goods", F.lit(True))
    flagged = join_nullable_key(lines, known_c, "customer", ["id"]).join(broadcast_if_small(known_g), "goods", "left")
    no_c = F.col("_known_customer").isNull()
    no_g = F.col("_known_goods").isNull()
    reason = F.when(no_c & no_g, "both").when(no_c, "customer").when(no_g, "goods")
    return flagged.where(no_c | no_g).select("id", "customer", "goods", reason.alias("reason"))


def late_arriving_lines(order_lines: DataFrame, hours: int = 24) -> DataFrame:
    """Lines entered more than ``hours`` after ordering, per arrival date and channel."""
    lines = distinct_lines(order_lines, ["order_dt", "created_at", "site"])
    late = lines.where(F.col("created_at") > F.col("order_dt") + F.expr(f"INTERVAL {int(hours)} HOURS"))
    return (late.groupBy(F.to_date("created_at").alias("arrival_date"), "site")
            .agg(F.count(F.lit(1)).alias("late_lines"),
                 F.max(F.timestamp_diff("DAY", F.col("order_dt"), F.col("created_at"))).cast("int")
                 .alias("max_delay_days")))


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls and distinct non-null values of every column of one table.

    Columns are unpivoted to (column, value) so that one aggregate covers them
    all; the distinct count shuffles on (column, value), never on one column.
    Values are compared through their string form, which is exact for every
    type the exports use.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns
    ])).alias("cell")).select("cell.*")
    prof = (long.groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("value").isNull()).alias("nulls"),
                 F.count_distinct("value").alias("distinct_values")))
    return prof.select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls", "distinct_values")


def source_table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile of every source table, as a health check before the marts run."""
    out = None
    for name, df in tables.items():
        prof = table_profile(df, name)
        out = prof if out is None else out.unionByName(prof)
    return out


def order_mart_reconciliation(order_lines: DataFrame, customers: DataFrame, goods_work: DataFrame, as_of: dt.date,
                              cfg: Config = DEFAULT) -> DataFrame:
    """What becomes of every exported line in the order mart of ``as_of``, per order month and outcome.

    The mart repeats a line for every copy of it and for every row of its
    customer and SKU in the masters; ``mart_rows`` and ``mart_revenue`` count
    these repeats, ``lines`` and ``revenue`` each id once. Lines are folded to
    (customer, SKU, month) before they meet the masters, so an account has no
    more rows in the join than catalogue and calendar allow.
    """
    revenue, rows = F.col("revenue"), F.col("export_rows")
    by_dates = (F.when(F.col("cancel_dt").isNotNull(), "cancelled").when(F.col("return_dt").isNotNull(), "returned")
                .when(F.col("order_date") > E.as_date(as_of), "future"))
    ids = (priced(order_lines, cfg)
           .groupBy("id", "customer", "goods", E.month_start(F.col("order_date")).alias("order_month"), by_dates.alias("dropped"))
           .agg(F.count(F.lit(1)).alias("export_rows"), F.max("revenue").alias("revenue")))
    key = ["customer", "goods", "order_month", "dropped"]
    cells = ids.groupBy(*key).agg(F.sum(rows).alias("export_rows"), F.count("id").alias("lines"), F.sum(revenue).alias("revenue"),
                                  F.sum(revenue * rows).alias("rows_revenue"))
    buyers = customers.where(F.col("customer").isNotNull()).groupBy("customer").agg(F.count(F.lit(1)).alias("_customers"))
    skus = goods_work.where(F.col("goods").isNotNull()).groupBy("goods").agg(F.count(F.lit(1)).alias("_skus"))
    cells = cells.join(buyers, "customer", "left").join(broadcast_if_small(skus), "goods", "left")
    outcome = (F.when(F.col("dropped").isNotNull(), F.col("dropped")).when(F.col("_customers").isNull(), "unknown_customer")
               .when(F.col("_skus").isNull(), "unknown_goods").otherwise("counted"))
    repeats = F.when(F.col("outcome") == "counted", F.col("_customers") * F.col("_skus"))
    return (cells.withColumn("outcome", outcome).groupBy("order_month", "outcome")
            .agg(F.sum(rows).alias("export_rows"), F.sum("lines").alias("lines"), F.sum(revenue).alias("revenue"),
                 F.coalesce(F.sum(rows * repeats), F.lit(0)).alias("mart_rows"),
                 F.sum(F.col("rows_revenue") * repeats).alias("mart_revenue")))
