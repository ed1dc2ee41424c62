"""Order-line operators: filters, prices, product classes and the joins to masters.

These are the building blocks of the customer order mart. Each takes and
returns DataFrames and keeps the row multiplicity the mart relies on: copies
of a line stay copies, and a code listed twice in a master doubles its lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsumiki.config import DEFAULT, Config
from tsumiki.functions import expressions as E
from tsumiki.operators.joins import broadcast_if_small, join_nullable_key, salted_join

GOODS_ATTRS = ["category_large", "category_medium", "category_detail", "category_line",
               "product_kbn", "regular_flg", "product_name"]


def typed_order_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with the declared types, from typed or text exports.

    Quantities and amounts become doubles, prices decimal(18,4), the
    subscription marker an int and the times zone-less timestamps; the
    calendar ``order_date`` and ``ship_date`` are added. A malformed value
    fails the job under ANSI mode rather than turning silently into null.
    """
    casts = {"qty": "double", "amt": "double", "price": "decimal(18,4)", "regular": "int", "id": "bigint",
             "line_no": "int", "order_dt": "timestamp_ntz", "ship_dt": "timestamp_ntz",
             "cancel_dt": "timestamp_ntz", "return_dt": "timestamp_ntz", "created_at": "timestamp_ntz",
             "updated_at": "timestamp_ntz"}
    typed = order_lines.select(*[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c)
                                 for c in order_lines.columns])
    return (typed.withColumn("order_date", F.to_date("order_dt"))
            .withColumn("ship_date", F.to_date("ship_dt")))


def valid_order_lines(order_lines: DataFrame) -> DataFrame:
    """Lines neither cancelled nor returned, judged by the dates (status is ignored)."""
    return order_lines.where(F.col("cancel_dt").isNull() & F.col("return_dt").isNull())


def order_lines_as_of(order_lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Lines whose order date is on or before ``as_of`` (a null order date drops the line).

    Cancellation and return dates play no part here, so a line cancelled after
    ``as_of`` is kept; the valid-line filter drops it regardless of ``as_of``.
    """
    return order_lines.where(F.to_date("order_dt") <= E.as_date(as_of))


def with_net_price(order_lines: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Adds order_date and the tax-exclusive ``net_price``."""
    return (order_lines
            .withColumn("order_date", F.to_date("order_dt"))
            .withColumn("net_price", E.net_unit_price(F.col("price"), F.col("order_date"), cfg.tax)))


def net_unit_price(order_lines: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """id, order_date, gross price and net unit price of every line."""
    return with_net_price(order_lines, cfg).select("id", "order_date", "price", "net_price")


def line_revenue(order_lines: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Net revenue of each line: the rounded net unit price times quantity."""
    return (with_net_price(order_lines, cfg)
            .select("id", "net_price", "qty",
                    E.line_revenue(F.col("net_price"), F.col("qty")).alias("revenue")))


def goods_with_type(goods_work: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """The product master with each SKU's ``goods_type``."""
    return goods_work.withColumn(
        "goods_type", E.goods_type(F.col("category_medium"), F.col("regular_flg"),
                                   F.col("product_kbn"), cfg.goods))


def goods_type(goods_work: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    return goods_with_type(goods_work, cfg).select(
        "goods", "category_medium", "product_kbn", "regular_flg", "goods_type")


def known_customer_lines(order_lines: DataFrame, customers: DataFrame, cfg: Config = DEFAULT,
                         salts: int = 32) -> DataFrame:
    """Lines paired with every customers row of exactly the same code.

    The customer table is reduced to one row per code with its number of
    copies, joined on the code, and each line is repeated once per copy. The
    shared guest account's lines are salted over ``salts`` tasks; other hot
    codes are split by adaptive skew handling.
    """
    copies = customers.where(F.col("customer").isNotNull()).groupBy("customer").agg(
        F.count(F.lit(1)).alias("_copies"))
    salt_of = [c for c in ("id", "order_id", "line_no", "goods", "order_dt") if c in order_lines.columns]
    joined = salted_join(order_lines, copies, "customer", [cfg.guest_customer], salts, salt_of)
    return (joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .select(*order_lines.columns))


def goods_enriched_lines(order_lines: DataFrame, goods_work: DataFrame,
                         attrs: list[str] | None = None) -> DataFrame:
    """Lines with their SKU's product attributes; unknown SKUs are dropped.

    The product master is small and of fixed size, so it is broadcast after a
    size check; a SKU listed twice doubles its lines.
    """
    attrs = GOODS_ATTRS if attrs is None else attrs
    goods = broadcast_if_small(goods_work.where(F.col("goods").isNotNull()).select("goods", *attrs))
    return order_lines.join(goods, "goods", "inner")


def order_day_count(order_lines: DataFrame) -> DataFrame:
    """Distinct order dates per customer code over valid lines, with no date limit."""
    return (valid_order_lines(order_lines)
            .groupBy("customer")
            .agg(F.count_distinct(F.to_date("order_dt")).cast("long").alias("max_order_rank")))


def subscription_contract_start(regulars: DataFrame) -> DataFrame:
    """Contract start of each subscription: the earliest event of its history."""
    return regulars.groupBy("regular_sales").agg(F.min("create_dt").alias("regular_contract_date"))


def with_contract(lines: DataFrame, regulars: DataFrame) -> DataFrame:
    """Adds ``regular_contract_date`` by subscription code.

    Most lines carry no subscription code; those are spread over all tasks
    instead of meeting in one.
    """
    contracts = subscription_contract_start(regulars).where(F.col("regular_sales").isNotNull())
    spread_of = [c for c in ("id", "order_id", "goods", "ship_dt") if c in lines.columns]
    return join_nullable_key(lines, contracts, "regular_sales", spread_of)


def first_subscription_flag_expr(ship_dt, contract_dt, cfg: Config = DEFAULT):
    """1 when whole elapsed days from contract start to shipment are at most the limit.

    Elapsed time counts hours (20 days 23 hours passes); there is no lower
    bound, so a shipment before the contract passes too. Otherwise null.
    """
    days = F.timestamp_diff("DAY", contract_dt, ship_dt)
    return F.when(days <= cfg.mart.first_subscription_max_days, F.lit(1))


def first_subscription_flag(order_lines: DataFrame, regulars: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    flagged = with_contract(order_lines.select("id", "regular_sales", "ship_dt"), regulars)
    return flagged.select(
        "id", "regular_sales", "ship_dt", "regular_contract_date",
        first_subscription_flag_expr(F.col("ship_dt"), F.col("regular_contract_date"), cfg)
        .cast("int").alias("first_regular_flg"))


def lines_with_order_days(lines: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Adds ``max_order_rank``, the customer's count of valid order days over all dates."""
    return lines.join(order_day_count(order_lines), "customer", "inner")


def order_day_ranks(lines: DataFrame) -> DataFrame:
    """Order-day rank and running first-shipment anchor per (customer, order_date).

    ``order_rank`` numbers a customer's order days 1, 2, 3... and
    ``ltv_anchor`` is the earliest ship date among lines ordered on or before
    the day. Both are computed on one row per customer and day, so the window
    never holds more rows per customer than there are calendar days.
    """
    days = lines.groupBy("customer", "order_date").agg(F.min("ship_date").alias("_day_first_ship"))
    by_day = Window.partitionBy("customer").orderBy("order_date")
    return days.select(
        "customer", "order_date",
        F.row_number().over(by_day).cast("long").alias("order_rank"),
        F.min("_day_first_ship").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("ltv_anchor"))


def order_rank(lines: DataFrame) -> DataFrame:
    """Lines with the dense rank of their order day within the customer."""
    return lines.join(order_day_ranks(lines).select("customer", "order_date", "order_rank"),
                      ["customer", "order_date"], "inner")


def running_first_ship(lines: DataFrame) -> DataFrame:
    """Lines with the earliest ship date among the customer's lines ordered on or before theirs."""
    return lines.join(order_day_ranks(lines).select("customer", "order_date", "ltv_anchor"),
                      ["customer", "order_date"], "inner")


def customer_copies(customers: DataFrame) -> DataFrame:
    """Number of customers rows per non-null code: the factor by which a code's lines repeat."""
    return (customers.where(F.col("customer").isNotNull())
            .groupBy("customer").agg(F.count(F.lit(1)).alias("copies")))


BASE_COLUMNS = ["id", "order_id", "customer", "goods", "order_date", "ship_date", "qty", "net_price",
                "revenue", "regular", "goods_type", "product_kbn", "category_line", "product_name",
                "order_rank", "max_order_rank", "ltv_anchor", "first_regular_flg"]


def order_base_lines(order_lines: DataFrame, customers: DataFrame, goods_work: DataFrame,
                     regulars: DataFrame, as_of: dt.date, cfg: Config = DEFAULT) -> DataFrame:
    """Enriched surviving order lines behind the customer order mart.

    A surviving line is valid, ordered on or before ``as_of``, and paired with
    every customers row and every goods row of its codes. Ranks and the LTV
    anchor are computed on one row per (customer, order day) rather than per
    line: a customer has at most one row per calendar day, so no window
    partition grows with the number of lines, not even the guest account's.
    The day values, with the customer's count of valid order days, are joined
    back on (customer, order_date), so no join moves all lines by customer alone.
    """
    lines = order_lines_as_of(valid_order_lines(order_lines), as_of)
    lines = with_net_price(lines.select("id", "order_id", "customer", "goods", "order_dt", "ship_dt",
                                        "qty", "price", "regular", "regular_sales"), cfg)
    lines = lines.withColumn("ship_date", F.to_date("ship_dt"))
    goods = goods_with_type(goods_work, cfg).select("goods", "goods_type", "product_kbn",
                                                    "category_line", "product_name")
    lines = goods_enriched_lines(lines, goods, ["goods_type", "product_kbn", "category_line", "product_name"])
    lines = known_customer_lines(lines, customers, cfg)

    days = lines_with_order_days(order_day_ranks(lines), order_lines)
    lines = lines.join(days, ["customer", "order_date"], "inner")
    lines = with_contract(lines, regulars)
    return lines.select(
        "id", "order_id", "customer", "goods", "order_date", "ship_date", "qty", "net_price",
        E.line_revenue(F.col("net_price"), F.col("qty")).alias("revenue"),
        "regular", "goods_type", "product_kbn", "category_line", "product_name",
        "order_rank", "max_order_rank", "ltv_anchor",
        first_subscription_flag_expr(F.col("ship_dt"), F.col("regular_contract_date"), cfg)
        .cast("int").alias("first_regular_flg"))
