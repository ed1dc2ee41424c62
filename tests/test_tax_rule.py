"""The tax rule against Python's decimal arithmetic on random prices and dates."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tsumiki.operators import lines as L
from tsumiki.sources.tables import ORDER_LINES

from helpers import frame

prices = st.decimals(min_value=Decimal("-99999.9999"), max_value=Decimal("99999.9999"), places=4)
days = st.dates(min_value=dt.date(2018, 6, 1), max_value=dt.date(2021, 12, 31))


def expected(price: Decimal, day: dt.date) -> Decimal:
    if day >= dt.date(2019, 10, 1):
        return (price / Decimal("1.1")).quantize(Decimal("1"), rounding=ROUND_HALF_UP)
    if day >= dt.date(2019, 1, 21):
        return (price / Decimal("1.08")).quantize(Decimal("1"), rounding=ROUND_HALF_UP)
    return price


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(prices, days), min_size=1, max_size=200))
def test_net_unit_price_matches_decimal_arithmetic(spark, rows):
    df = frame(spark, ORDER_LINES, [dict(id=i, price=p, order_dt=dt.datetime.combine(d, dt.time(23, 59)))
                                    for i, (p, d) in enumerate(rows)])
    got = {r["id"]: r["net_price"] for r in L.net_unit_price(df).collect()}
    for i, (p, d) in enumerate(rows):
        assert got[i] == expected(p, d), (p, d)
