"""Hand-worked cases for the coupon operators and the customer coupon mart (invented rows)."""

import pytest
from pyspark.sql import functions as F

from tsumiki.operators import coupons as C
from tsumiki.sources.tables import COUPONS, CUSTOMERS

from helpers import by_key, d, frame, ts

AS_OF = d("2020-03-15")

COUPON_ROWS = [
    (1, "C1", "HBD2020", "2020-03-15", False),   # expires on the snapshot date: kept
    (2, "C1", "HBD2021", "2021-03-15", False),
    (3, "C1", "SPRING", "2020-04-01", True),     # used coupons still fill slots
    (4, "C1", "WELCOME", "2020-04-01", False),   # ties with 3 on expiry
    (5, "C1", "SUMMER", "2020-08-01", False),
    (6, "C1", "OLD", "2020-03-14", False),       # expired
    (7, "C2", None, "2020-04-01", False),        # no campaign code: in neither class
    (8, "C2", "hbd2020", "2020-05-01", False),   # lower case: not a birthday coupon
    (9, "C3", "HBD2020", None, False),           # no expiry: dropped
    (10, None, "SPRING", "2020-06-01", False),   # unknown customer
    (11, "C1", " HBD2020", "2020-09-01", False),  # leading space: not a birthday coupon
]


@pytest.fixture(scope="module")
def inputs(spark):
    coupons = frame(spark, COUPONS, [
        dict(coupon=c, customer=cu, coupon_event=ev, coupon_event_name=f"K{c}", discount_yen=500,
             s_dt=d("2020-01-01") if c != 4 else d("2020-03-20"), expires_dt=d(ex) if ex else None, used=used,
             issued_at=ts("2020-01-01 00:00"))
        for c, cu, ev, ex, used in COUPON_ROWS])
    customers = frame(spark, CUSTOMERS, [dict(customer=c, point=10, guid=f"g{c}") for c in ("C1", "C2", "C3", "C4")])
    return customers, coupons


def test_coupon_mart_slots(inputs):
    customers, coupons = inputs
    mart = C.customer_coupon_mart(customers, coupons, AS_OF)
    assert mart.columns == C.COUPON_MART_COLUMNS
    rows = by_key(mart)
    assert set(rows) == {"C1", "C2", "C3", "C4"}
    got = {k: (v["hb_coupon_event_name"], v["coupon_event_name_1"], v["coupon_event_name_2"]) for k, v in rows.items()}
    assert got == {"C1": ("K1", "K3", "K4"), "C2": (None, "K8", None), "C3": (None, None, None),
                   "C4": (None, None, None)}
    c1 = rows["C1"]
    assert (c1["coupon_used_1"], c1["coupon_s_dt_2"], c1["hb_coupon_expires_dt"]) == (True, d("2020-03-20"),
                                                                                       d("2020-03-15"))


def test_copied_customer_rows_stay_copies(inputs):
    customers, coupons = inputs
    doubled = customers.unionByName(customers.where(F.col("customer") == "C2"))
    assert C.customer_coupon_mart(doubled, coupons, AS_OF).count() == 5


def test_coupon_class_prefix_is_exact(inputs):
    _, coupons = inputs
    got = {r["coupon"]: r["is_birthday"] for r in C.coupon_class(coupons).collect()}
    assert (got[1], got[7], got[8], got[11]) == (True, None, False, False)


def test_coupon_rank_numbers_each_group(inputs):
    _, coupons = inputs
    ranks = {(r["coupon"]): (r["is_birthday"], r["row_no"]) for r in C.coupon_rank(coupons, AS_OF).collect()}
    assert ranks[1] == (True, 1) and ranks[2] == (True, 2)
    assert [ranks[c][1] for c in (3, 4, 5, 11)] == [1, 2, 3, 4]
    assert ranks[10] == (False, 1) and 6 not in ranks and 9 not in ranks and 7 not in ranks


def test_copied_coupons_count_separately(spark, inputs):
    _, coupons = inputs
    copied = coupons.unionByName(coupons.where(F.col("coupon") == 3))
    top = C.top_coupons(copied, AS_OF).where((F.col("customer") == "C1") & ~F.col("is_birthday"))
    assert sorted((r["row_no"], r["coupon"]) for r in top.collect()) == [(1, 3), (2, 3)]
