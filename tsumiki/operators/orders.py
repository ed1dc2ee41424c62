"""Order and sales analyses over the line export.

The export repeats about 0.3% of lines (same id, identical values). These
analyses count each line id once: ``distinct_lines`` prunes to the columns a
job needs and keeps one row per id, a shuffle on the well-spread line id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsumiki.config import DEFAULT, Config
from tsumiki.functions import expressions as E
from tsumiki.operators import lines as L
from tsumiki.operators.joins import broadcast_if_small, estimated_bytes
from tsumiki.operators.ranking import exact_percentiles


def distinct_lines(order_lines: DataFrame, columns: list[str]) -> DataFrame:
    """One row per non-null line id with the chosen columns."""
    cols = ["id", *[c for c in columns if c != "id"]]
    return order_lines.where(F.col("id").isNotNull()).select(*cols).dropDuplicates(["id"])


#: Stored bytes of the columns that one task groups by order; grouped, they take some 80 times that memory.
TASK_BYTES = 4 << 20
#: From here on, an estimate says that Spark does not know the size.
UNKNOWN_BYTES = 1 << 50


def distinct_order_lines(order_lines: DataFrame, columns: list[str]) -> DataFrame:
    """One row per line id of each order, partitioned by the order for what follows.

    Copies of a line share its order, so one shuffle serves both the removal of
    copies and an aggregate per order. Large exports are cut into more parts
    than the session's, so that the memory of a task does not grow with them.
    """
    cols = ["order_id", "id", *[c for c in columns if c not in ("order_id", "id")]]
    lines = order_lines.where(F.col("order_id").isNotNull() & F.col("id").isNotNull()).select(*cols)
    size = estimated_bytes(lines)
    parts = size // TASK_BYTES + 1 if size < UNKNOWN_BYTES else 0
    more = [parts] if parts > int(order_lines.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    return lines.repartition(*more, "order_id").dropDuplicates(["order_id", "id"])


def priced(lines: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Adds order_date, net_price and revenue (net unit price times quantity)."""
    return (L.with_net_price(lines, cfg)
            .withColumn("revenue", E.line_revenue(F.col("net_price"), F.col("qty"))))


def valid_distinct_lines(order_lines: DataFrame, columns: list[str], cfg: Config = DEFAULT) -> DataFrame:
    """Valid lines, one per id, priced."""
    needed = sorted(set(columns) | {"order_dt", "price", "qty"})
    return priced(distinct_lines(L.valid_order_lines(order_lines), needed), cfg)


def order_summary(order_lines: DataFrame, cfg: Config = DEFAULT, smallest: tuple[str, ...] = ()) -> DataFrame:
    """One row per order: customer, date, line counts, quantity, net revenue, cancellation.

    Columns named in ``smallest`` follow, each with its smallest value among all lines of the order.
    """
    lines = priced(distinct_order_lines(order_lines, ["customer", "order_dt", "ship_dt", "cancel_dt", "return_dt",
                                                      "qty", "price", *smallest]), cfg)
    valid = F.col("cancel_dt").isNull() & F.col("return_dt").isNull()
    return (lines.groupBy("order_id")
            .agg(F.min("customer").alias("customer"),
                 F.to_date(F.min("order_dt")).alias("order_date"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_if(valid).alias("valid_lines"),
                 E.sum_if(valid, F.col("qty")).alias("qty"),
                 E.sum_if(valid, F.col("revenue")).alias("net_revenue"),
                 F.max(F.when(valid, F.to_date("ship_dt"))).alias("last_ship_date"),
                 F.max(F.col("cancel_dt").isNotNull()).alias("cancelled"),
                 *[F.min(c).alias(c) for c in smallest]))


def basket_value_by_channel(order_lines: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Distribution of order values per order month and sales channel; orders without a value are left out."""
    orders = (order_summary(order_lines, cfg, smallest=("site",)).where(F.col("net_revenue").isNotNull())
              .select(E.month_start(F.col("order_date")).alias("order_month"), "site", F.col("net_revenue").alias("value"))
              .checkpoint())
    group = ["order_month", "site"]
    totals = orders.groupBy(*group).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("value").alias("total_value"), F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    percents = [25, 50, 75, 90]
    return totals.join(exact_percentiles(orders, group, "value", percents), group).select(
        *group, "orders", "total_value", "mean_value", "min_value", *[f"p{p}" for p in percents], "max_value")


def basket_size_distribution(order_lines: DataFrame) -> DataFrame:
    """Number of orders by their count of valid lines."""
    lines = distinct_order_lines(L.valid_order_lines(order_lines), [])
    sizes = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("orders"))


def promotion_code_revenue(order_lines: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Orders, buyers and net revenue per promotion code and order year."""
    lines = valid_distinct_lines(order_lines.where(F.col("promotion_code").isNotNull()),
                                 ["promotion_code", "order_id", "customer"], cfg)
    return (lines.groupBy("promotion_code", F.year("order_dt").alias("order_year"))
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("customer").alias("buyers"),
                 F.sum("revenue").alias("revenue")))


def daily_orders_by_channel(order_lines: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Daily orders, valid lines and net revenue per sales channel and device."""
    lines = valid_distinct_lines(order_lines, ["order_id", "site", "devicetype"], cfg)
    return (lines.groupBy("order_date", "site", "devicetype")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("revenue").alias("revenue")))


def ship_lead_time(order_lines: DataFrame) -> DataFrame:
    """Calendar days from order to shipment per order month and channel."""
    lines = distinct_lines(L.valid_order_lines(order_lines).where(F.col("ship_dt").isNotNull()),
                           ["order_dt", "ship_dt", "site"])
    lead = F.datediff(F.to_date("ship_dt"), F.to_date("order_dt"))
    return (lines.groupBy(E.month_start(F.to_date("order_dt")).alias("order_month"), "site")
            .agg(F.count(F.lit(1)).alias("shipped_lines"),
                 F.min(lead).alias("min_lead"), F.max(lead).alias("max_lead"),
                 F.avg(lead.cast("double")).alias("mean_lead")))


def return_cancel_rates(order_lines: DataFrame) -> DataFrame:
    """Cancelled and returned line shares per SKU and order year (status is not used)."""
    lines = distinct_lines(order_lines.where(F.col("goods").isNotNull()),
                           ["goods", "order_dt", "cancel_dt", "return_dt"])
    return (lines.groupBy("goods", F.year("order_dt").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("cancel_dt").isNotNull()).alias("cancelled"),
                 F.count_if(F.col("return_dt").isNotNull()).alias("returned"))
            .withColumn("cancel_rate", F.col("cancelled").cast("double") / F.col("lines"))
            .withColumn("return_rate", F.col("returned").cast("double") / F.col("lines")))


def tax_period_revenue(order_lines: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Gross and tax-exclusive revenue of valid lines per tax period of the order date."""
    lines = valid_distinct_lines(order_lines, [], cfg)
    return (lines.groupBy(E.tax_period(F.col("order_date"), cfg.tax).alias("tax_period"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.col("price").cast("double") * F.col("qty")).alias("gross"),
                 F.sum("revenue").alias("net")))


def top_goods_per_month(order_lines: DataFrame, top: int = 10, cfg: Config = DEFAULT) -> DataFrame:
    """The SKUs with the highest net revenue in each shipping month (ties by SKU)."""
    lines = valid_distinct_lines(order_lines.where(F.col("ship_dt").isNotNull() & F.col("goods").isNotNull()),
                                 ["goods", "ship_dt"], cfg)
    per = (lines.groupBy(E.month_start(F.to_date("ship_dt")).alias("ship_month"), "goods")
           .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))
    w = Window.partitionBy("ship_month").orderBy(F.col("revenue").desc(), F.col("goods").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("ship_month", "rank", "goods", "revenue"))


def monthly_revenue_by_goods_type(order_lines: DataFrame, goods_work: DataFrame,
                                  cfg: Config = DEFAULT) -> DataFrame:
    """Net revenue, orders and buyers per shipping month and product class."""
    lines = valid_distinct_lines(order_lines.where(F.col("ship_dt").isNotNull()),
                                 ["goods", "ship_dt", "order_id", "customer"], cfg)
    goods = broadcast_if_small(L.goods_with_type(goods_work, cfg).where(F.col("goods").isNotNull())
                               .select("goods", "goods_type"))
    lines = lines.join(goods, "goods", "inner")
    return (lines.groupBy(E.month_start(F.to_date("ship_dt")).alias("ship_month"), "goods_type")
            .agg(F.sum("revenue").alias("revenue"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("customer").alias("buyers")))
