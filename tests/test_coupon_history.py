"""The coupon history against the coupon mart of each day."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tsumiki.operators.coupons import top_coupons
from tsumiki.plans.coupon_history import coupon_slot_history
from tsumiki.sources import tables as TB
from tsumiki.sources.tables import read_table

from helpers import canonical, frame, ts


def _day_by_day(customers, coupons, first, last):
    """Rows of the coupon mart of every day, with what was known on it."""
    out, day = [], first
    while day <= last:
        known = customers.where(F.to_date("registered_at") <= F.lit(day)).select("customer").distinct()
        top = top_coupons(coupons.where(F.to_date("issued_at") <= F.lit(day)), day).join(known, "customer")
        slot = F.when(F.col("is_birthday"), "hb").otherwise(F.col("row_no").cast("string"))
        out += top.select(F.lit(day).alias("as_of"), "customer", slot.alias("slot"), "coupon_event_name", "s_dt", "expires_dt").collect()
        day += dt.timedelta(days=1)
    return canonical(out)


def test_history_equals_the_mart_of_each_day(spark, root):
    customers, coupons = read_table(spark, root, "customers"), read_table(spark, root, "coupons")
    first, last = dt.date(2021, 5, 28), dt.date(2021, 6, 3)
    history = canonical(coupon_slot_history(customers, coupons, first, last).collect())
    assert history == _day_by_day(customers, coupons, first, last) != []
    # a longer range only adds rows
    longer = coupon_slot_history(customers, coupons, first - dt.timedelta(days=9), last).where(F.col("as_of") >= F.lit(first))
    assert canonical(longer.collect()) == history


def test_overlapping_tied_and_copied_coupons(spark):
    r = random.Random(4)
    start = dt.datetime(2021, 1, 1)

    # made-up coupons in few days, so that they overlap, tie and repeat
    def coupon(i):
        issued = start + dt.timedelta(days=r.randrange(12), hours=r.randrange(24))
        return {"coupon": i, "customer": r.choice(["a", "b", "hot", "hot", "late", "unknown", None]), "issued_at": issued,
                "coupon_event": r.choice(["HBD1", "X", "X", None]), "coupon_event_name": r.choice(["n", "m", None]),
                "s_dt": issued.date(), "expires_dt": r.choice([None, *[issued.date() + dt.timedelta(days=n) for n in (-1, 0, 1, 4, 9)]])}

    rows = [coupon(i) for i in range(500)]
    coupons = frame(spark, TB.COUPONS, rows + rows[:30])
    customers = frame(spark, TB.CUSTOMERS, [{"customer": c, "registered_at": ts(day)} for c, day in (
        ("a", "2020-12-01"), ("a", "2020-12-01"), ("b", "2021-01-04"), ("hot", "2020-01-01"), ("late", "2021-01-09"), (None, "2020-01-01"))])
    first, last = dt.date(2021, 1, 2), dt.date(2021, 1, 15)
    assert canonical(coupon_slot_history(customers, coupons, first, last).collect()) == _day_by_day(customers, coupons, first, last)


def test_empty_ranges_and_tables(spark):
    none, day = frame(spark, TB.COUPONS, []), dt.date(2021, 1, 1)
    customers = frame(spark, TB.CUSTOMERS, [{"customer": "a", "registered_at": ts("2020-01-01")}])
    assert coupon_slot_history(customers, none, day, day).count() == 0
    one = frame(spark, TB.COUPONS, [{"coupon": 1, "customer": "a", "coupon_event": "X", "issued_at": ts("2020-12-01"), "expires_dt": day}])
    assert coupon_slot_history(customers, one, day, day).count() == 1
    assert coupon_slot_history(customers, one, day, day - dt.timedelta(days=1)).count() == 0
