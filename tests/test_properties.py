"""Properties of the marts that must hold on any data."""

import datetime as dt

from pyspark.sql import functions as F

from tsumiki.operators import coupons as C
from tsumiki.plans import order_mart as M
from tsumiki.sources.tables import scan_sources

from helpers import canonical

AS_OF = dt.date(2021, 6, 15)


def _mart(src, order_lines=None):
    return M.customer_order_mart(order_lines if order_lines is not None else src.order_lines, src.customers,
                                 src.goods_work, src.regulars, AS_OF)


def test_result_does_not_depend_on_partitioning(spark, root):
    src = scan_sources(spark, root)
    base = canonical(_mart(src).collect())
    shuffled = src.order_lines.repartition(13, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert canonical(_mart(src, shuffled).collect()) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_an_added_cancelled_line_changes_nothing(spark, root):
    src = scan_sources(spark, root)
    extra = src.order_lines.limit(50).withColumn("id", F.col("id") + 10**12).withColumn(
        "cancel_dt", F.col("order_dt"))
    assert canonical(_mart(src, src.order_lines.unionByName(extra)).collect()) == canonical(_mart(src).collect())


def test_coupon_mart_keeps_every_customer_row(spark, root):
    src = scan_sources(spark, root)
    assert C.customer_coupon_mart(src.customers, src.coupons, AS_OF).count() == src.customers.count()


def test_coupon_slots_are_ordered_by_expiry(spark, root):
    src = scan_sources(spark, root)
    mart = C.customer_coupon_mart(src.customers, src.coupons, AS_OF)
    bad = mart.where(F.col("coupon_expires_dt_1") > F.col("coupon_expires_dt_2"))
    assert bad.count() == 0
    assert mart.where(F.col("coupon_expires_dt_1") < F.lit(AS_OF)).count() == 0


def test_ltv_is_monotone_in_the_horizon_for_non_negative_revenue(spark, root):
    src = scan_sources(spark, root)
    positive = src.order_lines.where(F.col("price") >= 0)
    mart = _mart(src, positive)
    assert mart.where(F.col("one_year_ltv") > F.col("two_year_ltv")).count() == 0


def test_order_counts_can_exceed_order_days_but_ranks_count_days(spark, root):
    src = scan_sources(spark, root)
    mart = _mart(src)
    assert mart.where(F.col("order_times") < 1).count() == 0
    assert mart.where(F.col("f_rank") != F.concat(F.lit("F"), F.least("order_times", F.lit(4)).cast("string"))) \
        .count() == 0
