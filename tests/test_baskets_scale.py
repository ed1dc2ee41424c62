"""Baskets of a customer with thousands of order and ship day pairs."""

import datetime as dt

from pyspark.sql import functions as F

from tsumiki.plans import order_mart as M
from tsumiki.sources.tables import CUSTOMERS, GOODS_WORK, ORDER_LINES, REGULARS

from helpers import frame

FIRST_DAY, DAYS, SHIP_DAYS, SKUS = dt.date(2018, 1, 1), 800, 5, 30


def _orders(spark):
    """One shared account that buys every day; each day's lines ship over several days, and SKU i is bought from day i on."""
    day = (F.col("id") / SHIP_DAYS).cast("int")
    made = {"id": F.col("id"), "order_id": F.concat(F.lit("O"), day.cast("string")), "customer": F.lit("shared"),
            "goods": F.concat(F.lit("G"), F.lpad((day % SKUS).cast("string"), 2, "0")), "qty": F.lit(1.0), "price": F.lit(110),
            "order_dt": F.date_add(F.lit(FIRST_DAY), day), "ship_dt": F.date_add(F.lit(FIRST_DAY), day + F.col("id").cast("int") % SHIP_DAYS)}
    return spark.range(DAYS * SHIP_DAYS).select(
        *[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ORDER_LINES])


def test_lists_hold_each_sku_once_whatever_the_number_of_days(spark):
    names = [f"G{i:02}" for i in range(SKUS)]
    goods = frame(spark, GOODS_WORK, [dict(goods=g, product_name=g.lower(), product_kbn="メイク本品") for g in names])
    customers = frame(spark, CUSTOMERS, [dict(customer="shared", point=0)])
    plan = M.OrderMartPlan(_orders(spark), customers, goods, frame(spark, REGULARS, []), FIRST_DAY + dt.timedelta(DAYS))
    row = M.customer_measures(plan, ["frequency", "baskets"]).collect()[0]
    assert row["order_times"] == DAYS
    assert row["all_goods"] == row["one_year_goods"] == ",".join(names)
    assert (row["first_goods"], row["second_goods"], row["third_goods"]) == ("G00", "G01", "G02")
    assert row["latest_goods"] == names[(DAYS - 1) % SKUS] and row["all_goods_type"] == "メイク本品"


def test_no_aggregate_over_lines_or_days_gathers_values(spark):
    empty = [frame(spark, s, []) for s in (ORDER_LINES, CUSTOMERS, GOODS_WORK, REGULARS)]
    plan = M.OrderMartPlan(*empty, FIRST_DAY)
    for part in (plan.cells, plan.ranked_cells, plan.order_days):
        assert "collect_" not in part._jdf.queryExecution().optimizedPlan().toString()
