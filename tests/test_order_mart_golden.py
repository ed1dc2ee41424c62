"""Hand-worked cases for the order-line operators and the customer order mart.

The rows below are small invented shop data; expected values were worked out
by hand from the mart's rules, not recorded from a run.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tsumiki.operators import lines as L
from tsumiki.plans import order_mart as M
from tsumiki.sources.tables import CUSTOMERS, GOODS_WORK, ORDER_LINES, REGULARS

from helpers import by_key, d, frame, ts

AS_OF = d("2020-03-15")

GOODS = [
    dict(goods="G1", category_large="スキンケア", category_medium="モイスチャートライアル", category_line="モイスチャーライン",
         product_kbn="スキンケアトライアル", regular_flg="1", product_name="お試しセット"),
    dict(goods="G2", category_large="スキンケア", category_medium="化粧水", category_line="モイスチャーライン",
         product_kbn="スキンケア本品", regular_flg="1", product_name="モイストローション"),
    dict(goods="G3", category_large="メイク", category_medium="ファンデーション", product_kbn="メイク本品", regular_flg="0",
         product_name="マットスムースミネラルファンデーション"),
    dict(goods="G4", category_large="メイク", category_medium="リップ", product_kbn="メイク本品", regular_flg="0",
         product_name="リップA"),
    dict(goods="G5", category_large="メイク", category_medium="リップ", product_kbn="サンプル", regular_flg="0",
         product_name="リップ見本"),
]


def _line(i, order_id, customer, goods, order_dt, ship_dt, price, qty, **kw):
    return dict(id=i, order_id=order_id, line_no=1, customer=customer, goods=goods, order_dt=ts(order_dt),
                ship_dt=ts(ship_dt) if ship_dt else None, price=Decimal(price), qty=float(qty), regular=0,
                status="出荷済", site="web", created_at=ts(order_dt), updated_at=ts(order_dt), **kw)


LINES = [
    _line(1, "O1", "C1", "G1", "2019-01-20 10:00", "2019-01-22 00:00", "1000", 1),
    _line(2, "O2", "C1", "G3", "2019-01-21 09:00", "2019-01-23 00:00", "1000", 2),
    _line(3, "O3", "C1", "G4", "2019-01-21 18:00", "2019-01-25 00:00", "1080", 1),
    _line(4, "O4", "C1", "G2", "2019-10-01 00:00", "2020-01-23 00:00", "2200", 1),
    {**_line(5, "O5", "C1", "G2", "2020-03-08 00:00", "2020-03-10 11:00", "3300", 1), "regular": 1,
     "regular_sales": "R1"},
    _line(6, "O6", "C1", "G4", "2020-03-14 00:00", "2020-03-17 00:00", "1100", 1),
    {**_line(7, "O7", "C1", "G3", "2020-02-01 00:00", None, "1100", 1), "cancel_dt": ts("2020-02-02 00:00")},
    _line(8, "O8", "C2", "G5", "2020-03-01 00:00", None, "110", 1),
    _line(9, "O9", "C2", "G3", "2020-04-01 00:00", None, "1100", 1),
    {**_line(10, "O10", "C3", "G3", "2020-01-05 00:00", "2020-01-07 00:00", "1100", 1),
     "return_dt": ts("2020-01-20 00:00")},
    _line(11, "O11", "C4", "G9", "2019-12-01 00:00", "2019-12-03 00:00", "1100", 1),
    _line(12, "O12", "C4", "G3", "2019-12-05 00:00", "2019-12-07 00:00", "1100", 1),
    # odd rows: a padded code and a null code match no customer
    _line(13, "O13", " C1", "G3", "2020-03-01 00:00", "2020-03-02 00:00", "1100", 1),
    _line(14, "O14", None, "G3", "2020-03-01 00:00", "2020-03-02 00:00", "1100", 1),
]

REGS = [dict(regular_sales="R1", customer="C1", goods="G2", create_dt=ts("2020-02-18 12:00"), event="作成",
             cycle_days=30),
        dict(regular_sales="R1", customer="C1", goods="G2", create_dt=ts("2020-03-01 00:00"), event="周期変更",
             cycle_days=45)]


@pytest.fixture(scope="module")
def inputs(spark):
    customers = frame(spark, CUSTOMERS, [dict(customer=c, point=0, registered_at=ts("2018-01-01 00:00"))
                                         for c in ("C1", "C2", "C3", "C4")])
    return (frame(spark, ORDER_LINES, LINES), customers, frame(spark, GOODS_WORK, GOODS),
            frame(spark, REGULARS, REGS))


@pytest.fixture(scope="module")
def mart(inputs):
    return by_key(M.customer_order_mart(*inputs, AS_OF))


def test_mart_rows_and_columns(inputs, mart):
    df = M.customer_order_mart(*inputs, AS_OF)
    assert df.columns == M.MART_COLUMNS and len(df.columns) == 66
    assert set(mart) == {"C1", "C2", "C4"}


def test_frequency_and_milestones(mart):
    c1 = mart["C1"]
    assert (c1["f_rank"], c1["order_times"]) == ("F4", 5)
    assert (c1["first_order_date"], c1["last_order_date"]) == (d("2019-01-20"), d("2020-03-14"))
    assert (c1["first_ship_date"], c1["last_ship_date"]) == (d("2019-01-22"), d("2020-03-17"))
    assert (c1["second_ship_date"], c1["third_ship_date"], c1["forth_ship_date"]) == (
        d("2019-01-23"), d("2020-01-23"), d("2020-03-10"))
    assert (mart["C2"]["f_rank"], mart["C2"]["first_ship_date"]) == ("F1", None)


def test_month_revenue_segments(mart):
    c1 = mart["C1"]
    assert c1["total_in_a_month"] == 4000 and c1["order_count_in_a_month"] == 2
    assert (c1["total_in_a_month_skincare"], c1["total_in_a_month_make"]) == (3000, 1000)
    assert (c1["total_in_a_month_point_make"], c1["total_in_a_month_base_make"]) == (1000, None)
    assert (c1["total_in_a_month_regular"], c1["total_in_a_month_first_regular"]) == (3000, 3000)
    assert c1["total_in_a_year"] == 1000
    assert (mart["C2"]["total_in_a_month"], mart["C2"]["order_count_in_a_month"]) == (None, 0)


def test_recency_and_flags(mart):
    c1, c2, c4 = mart["C1"], mart["C2"], mart["C4"]
    assert (c1["days_from_last_skincare"], c1["days_from_last_make"], c1["days_from_last_purchase"]) == (5, -2, -2)
    assert (c1["skincare_active"], c1["make_active"]) == (True, True)
    assert (c2["skincare_active"], c2["make_active"], c2["days_from_last_purchase"]) == (False, False, None)
    assert (c4["days_from_last_make"], c4["skincare_active"], c4["make_active"]) == (99, False, True)


def test_baskets(mart):
    c1 = mart["C1"]
    assert (c1["first_goods"], c1["second_goods"], c1["third_goods"]) == ("G1", "G3,G4", "G2")
    assert (c1["one_year_goods"], c1["latest_goods"], c1["all_goods"]) == ("G2,G4", "G4", "G1,G2,G3,G4")
    assert (c1["first_goods_line"], c1["second_goods_line"]) == ("モイスチャーライン", None)
    # a lost order day (future order, unknown SKU) leaves the latest basket empty
    assert (mart["C2"]["latest_goods"], mart["C2"]["all_goods"]) == (None, "G5")
    assert (mart["C4"]["latest_goods"], mart["C4"]["all_goods"]) == (None, "G3")


def test_ltv_and_trials(mart):
    assert (mart["C1"]["one_year_ltv"], mart["C1"]["two_year_ltv"]) == (3852, 9852)
    assert (mart["C4"]["one_year_ltv"], mart["C2"]["one_year_ltv"]) == (1000, None)
    assert (mart["C1"]["first_mtr_date"], mart["C1"]["first_smtr_date"]) == (None, d("2019-01-22"))


def test_order_counts(mart):
    c1 = mart["C1"]
    assert (c1["make_order_times"], c1["make_product_order_time"]) == (3, 3)
    assert (c1["skincare_order_times"], c1["skincare_product_order_time"]) == (3, 2)
    assert (c1["regular_times"], c1["skin_mois_times"], c1["mat_found_times"]) == (1, 2, 1)
    assert (mart["C2"]["make_order_times"], mart["C4"]["mat_found_times"]) == (0, 1)


def test_copied_customer_doubles_sums_only(spark, inputs):
    lines, customers, goods, regs = inputs
    doubled = customers.unionByName(customers.where(F.col("customer") == "C4"))
    c4 = by_key(M.customer_order_mart(lines, doubled, goods, regs, AS_OF))["C4"]
    assert (c4["one_year_ltv"], c4["make_order_times"], c4["order_times"]) == (2000, 1, 1)


def test_base_lines_match_mart_inputs(inputs):
    base = L.order_base_lines(*inputs, AS_OF)
    rows = {r["id"]: r for r in base.collect()}
    assert set(rows) == {1, 2, 3, 4, 5, 6, 8, 12}
    assert (rows[2]["net_price"], rows[3]["order_rank"], rows[5]["first_regular_flg"]) == (Decimal("926"), 2, 1)
    assert rows[8]["max_order_rank"] == 2 and rows[8]["ltv_anchor"] is None


@pytest.mark.parametrize("price,order_dt,expected", [
    ("2.75", "2019-10-01", "3"), ("-2.75", "2019-10-01", "-3"), ("1.65", "2019-10-01", "2"),
    ("12.75", "2019-01-20", "12.75"), ("1000", "2019-01-21", "926"), ("13.5", "2019-05-01", "13"),
])
def test_net_unit_price_rounds_half_away_from_zero(spark, price, order_dt, expected):
    df = frame(spark, ORDER_LINES, [dict(id=1, price=Decimal(price), order_dt=ts(f"{order_dt} 12:00"))])
    assert L.net_unit_price(df).first()["net_price"] == Decimal(expected)


def test_goods_type_rules(spark):
    rows = [dict(goods="A", category_medium="化粧水", regular_flg="1", product_kbn=None),
            dict(goods="B", category_medium="ツール", regular_flg=None, product_kbn="メイク本品"),
            dict(goods="C", category_medium="メイクトライアル", regular_flg="1", product_kbn="メイクトライアル"),
            dict(goods="D", category_medium=None, regular_flg="0", product_kbn="スキンケア本品")]
    got = {r["goods"]: r["goods_type"] for r in L.goods_type(frame(spark, GOODS_WORK, rows)).collect()}
    assert got == {"A": None, "B": "ポイントメイク本品", "C": "メイクトライアル", "D": "スキンケア本品"}


def test_first_subscription_flag_boundaries(spark):
    lines = frame(spark, ORDER_LINES, [
        dict(id=1, regular_sales="R", ship_dt=ts("2020-01-22 00:00")),
        dict(id=2, regular_sales="R", ship_dt=ts("2020-01-21 23:00")),
        dict(id=3, regular_sales="R", ship_dt=ts("2019-12-01 00:00")),
        dict(id=4, regular_sales="Q", ship_dt=ts("2020-01-05 00:00")),
        dict(id=5, regular_sales=None, ship_dt=ts("2020-01-05 00:00")),
    ])
    regs = frame(spark, REGULARS, [dict(regular_sales="R", create_dt=ts("2020-01-01 00:00"))])
    got = {r["id"]: r["first_regular_flg"] for r in L.first_subscription_flag(lines, regs).collect()}
    assert got == {1: None, 2: 1, 3: 1, 4: None, 5: None}


def test_running_anchor_for_ltv(spark):
    lines = frame(spark, ORDER_LINES, [
        _line(1, "A", "X", "G4", "2017-01-01 00:00", "2018-06-01 00:00", "100", 1),
        _line(2, "B", "X", "G4", "2017-01-02 00:00", "2017-01-03 00:00", "100", 1),
    ])
    customers = frame(spark, CUSTOMERS, [dict(customer="X", point=0)])
    regs = frame(spark, REGULARS, [])
    got = by_key(M.customer_order_mart(lines, customers, frame(spark, GOODS_WORK, GOODS), regs, AS_OF))
    assert got["X"]["one_year_ltv"] == 200


@pytest.mark.parametrize("ship,active", [("2019-11-16", True), ("2019-11-15", False)])
def test_skincare_activity_boundary(spark, ship, active):
    lines = frame(spark, ORDER_LINES, [_line(1, "A", "X", "G2", "2019-11-01 00:00", f"{ship} 00:00", "1100", 1)])
    customers = frame(spark, CUSTOMERS, [dict(customer="X", point=0)])
    got = by_key(M.customer_order_mart(lines, customers, frame(spark, GOODS_WORK, GOODS),
                                       frame(spark, REGULARS, []), AS_OF))
    assert got["X"]["skincare_active"] is active


@pytest.mark.parametrize("ordered,included", [("2019-03-16", True), ("2019-03-15", False)])
def test_one_year_basket_boundary(spark, ordered, included):
    lines = frame(spark, ORDER_LINES, [_line(1, "A", "X", "G4", f"{ordered} 10:00", None, "1100", 1)])
    customers = frame(spark, CUSTOMERS, [dict(customer="X", point=0)])
    got = by_key(M.customer_order_mart(lines, customers, frame(spark, GOODS_WORK, GOODS),
                                       frame(spark, REGULARS, []), AS_OF))
    assert got["X"]["one_year_goods"] == ("G4" if included else None)


def test_typed_order_lines_reads_text_exports(spark):
    text = spark.createDataFrame(
        [("7", "O7", "1", "C1", "G1", "2", "1100.5", "2201", "1", None, "2020-03-08 10:30:00",
          "2020-03-10 11:00:00", None, None)],
        "id string, order_id string, line_no string, customer string, goods string, qty string, price string, "
        "amt string, regular string, regular_sales string, order_dt string, ship_dt string, cancel_dt string, "
        "return_dt string")
    row = L.typed_order_lines(text).first()
    assert (row["id"], row["qty"], row["price"], row["regular"]) == (7, 2.0, Decimal("1100.5"), 1)
    assert (row["order_date"], row["ship_date"]) == (d("2020-03-08"), d("2020-03-10"))


def test_order_rank_and_running_first_ship_on_lines(inputs):
    lines, *_ = inputs
    c1 = L.with_net_price(L.valid_order_lines(lines)).where(F.col("customer") == "C1") \
        .withColumn("ship_date", F.to_date("ship_dt"))
    ranks = {r["id"]: r["order_rank"] for r in L.order_rank(c1).collect()}
    anchors = {r["id"]: r["ltv_anchor"] for r in L.running_first_ship(c1).collect()}
    assert [ranks[i] for i in (1, 2, 3, 4, 5, 6)] == [1, 2, 2, 3, 4, 5]
    assert set(anchors.values()) == {d("2019-01-22")}
