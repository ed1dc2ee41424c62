"""Hand-worked cases for the order, promotion, channel and subscription reports (invented rows)."""

from decimal import Decimal

import pytest

from tsumiki.operators import orders as O
from tsumiki.operators import subscriptions as S
from tsumiki.sources.tables import ORDER_LINES, REGULARS

from helpers import d, frame, ts


def _line(i, order, customer, goods, ordered, shipped, price, qty, **more):
    return dict(id=i, order_id=order, customer=customer, goods=goods, order_dt=ts(ordered), ship_dt=ts(shipped) if shipped else None,
                price=Decimal(price), qty=qty and float(qty), **({"site": "web", "regular": 0} | more))


LINES = [
    _line(1, "O1", "C1", "G1", "2020-01-05 10:00", "2020-01-07 09:00", "1100", 2, promotion_code="P"),
    _line(1, "O1", "C1", "G1", "2020-01-05 10:00", "2020-01-07 09:00", "1100", 2, promotion_code="P"),  # an exact copy
    _line(2, "O1", "C1", "G2", "2020-01-05 10:00", None, "550", 1, promotion_code="P", cancel_dt=ts("2020-01-06 00:00")),
    _line(3, "O2", "C2", "G1", "2019-02-01 23:59", "2019-02-02 00:01", "1080", 1, promotion_code="P", site="mall_r"),
    _line(4, "O3", "C2", "G1", "2018-12-31 12:00", "2019-01-10 12:00", "999", 1),
    _line(5, "O4", "C1", "G1", "2020-01-20 00:00", "2020-01-25 00:00", "3300", 1, regular=1, regular_sales="R1", promotion_code="P"),
    _line(6, "O5", "C1", "G2", "2020-02-20 00:00", "2020-02-25 00:00", "3300", None, regular=1, regular_sales="R1"),
    _line(7, "O6", "C1", "G2", "2020-03-01 00:00", "2020-03-02 00:00", "3300", 1, regular=1, regular_sales="R1", return_dt=ts("2020-03-09 00:00")),
]


@pytest.fixture(scope="module")
def lines(spark):
    return frame(spark, ORDER_LINES, LINES)


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_order_summary(lines):
    got = {r["order_id"]: tuple(r)[1:] for r in O.order_summary(lines).collect()}
    assert got["O1"] == ("C1", d("2020-01-05"), 2, 1, 2.0, 2000.0, d("2020-01-07"), True)
    assert got["O5"] == ("C1", d("2020-02-20"), 1, 1, None, None, d("2020-02-25"), False)
    assert got["O6"] == ("C1", d("2020-03-01"), 1, 0, None, None, None, False)


def test_basket_sizes_count_valid_lines_once(lines):
    assert _rows(O.basket_size_distribution(lines)) == {(1, 5)}


def test_promotion_and_channel_reports(lines):
    assert _rows(O.promotion_code_revenue(lines)) == {("P", 2020, 2, 1, 5000.0), ("P", 2019, 1, 1, 1000.0)}
    days = _rows(O.daily_orders_by_channel(lines))
    assert (d("2019-02-01"), "mall_r", None, 1, 1, 1000.0) in days and (d("2020-02-20"), "web", None, 1, 1, None) in days
    assert len(days) == 5


def test_lead_time_counts_calendar_days(lines):
    got = _rows(O.ship_lead_time(lines))
    assert (d("2019-02-01"), "mall_r", 1, 1, 1, 1.0) in got and (d("2020-01-01"), "web", 2, 2, 5, 3.5) in got


def test_return_and_cancel_rates(lines):
    got = _rows(O.return_cancel_rates(lines))
    assert ("G2", 2020, 3, 1, 1, 1 / 3, 1 / 3) in got and ("G1", 2020, 2, 0, 0, 0.0, 0.0) in got


def test_tax_periods(lines):
    assert _rows(O.tax_period_revenue(lines)) == {
        ("rate_10", 3, 5500.0, 5000.0), ("rate_8", 1, 1080.0, 1000.0), ("untaxed", 1, 999.0, 999.0)}


def test_subscription_shipments_and_churn(spark, lines):
    events = [dict(regular_sales="R1", customer="C1", create_dt=ts("2020-01-15 08:00"), event="作成"),
              dict(regular_sales="R1", customer="C1", create_dt=ts("2020-04-01 00:00"), event="解約"),
              dict(regular_sales="R2", customer="C2", create_dt=ts("2020-01-31 23:00"), event="作成")]
    shipments = S.subscription_shipments(frame(spark, REGULARS, events), lines)
    assert _rows(shipments) == {
        ("R1", "C1", ts("2020-01-15 08:00"), 2, d("2020-01-25"), d("2020-02-25"), True),
        ("R2", "C2", ts("2020-01-31 23:00"), 0, None, None, False)}
    assert _rows(S.subscription_churn_by_cohort(shipments)) == {(d("2020-01-01"), 2, 1, 0, 0)}
