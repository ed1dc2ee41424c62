"""Hand-worked cases of shipment cycles, due shipments, order values and the account of all lines."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from tsumiki.operators import subscriptions as SU
from tsumiki.operators.hygiene import order_mart_reconciliation
from tsumiki.operators.lines import order_base_lines
from tsumiki.operators.ranking import exact_percentiles
from tsumiki.sources import tables as TB
from tsumiki.sources.tables import scan_sources

from helpers import by_key, d, frame, ts


def _terms(code, day, cycle, event="作成", **more):
    return {"regular_sales": code, "customer": "c", "goods": "g", "create_dt": ts(day) if day else None, "event": event,
            "cycle_days": cycle, **more}


def _shipped(code, *days):
    return [{"id": hash((code, day)) % 10**9, "regular": 1, "regular_sales": code, "ship_dt": ts(day)} for day in days]


def test_shipments_against_the_cycle_of_their_time(spark):
    regulars = [
        _terms("changed", "2021-01-01", 30), _terms("changed", "2021-02-10T09:00:00", 60), _terms("changed", "2021-02-10T09:00:00", 45),
        _terms("skips", "2021-01-01", 30), _terms("skips", "2021-01-20", 30, "スキップ"), _terms("skips", "2021-03-05T23:00:00", 30, "スキップ"),
        _terms("undated", None, 20), _terms("undated", None, 30), _terms("first only", "2021-01-01", 30), _terms("none", "2021-01-01", 30)]
    lines = (_shipped("changed", "2021-01-05", "2021-02-04", "2021-03-21", "2021-05-20")  # 30 of 30, 45 of 45, 60 of 45
             # 59 days after a skip; one day before the next skip; then 40 days with the skip on the very day of the last shipment
             + _shipped("skips", "2021-01-05", "2021-03-05", "2021-04-14")
             + _shipped("undated", "2021-01-01", "2021-01-21T10:00:00", "2021-01-21T18:00:00", "2021-02-11")
             + _shipped("first only", "2021-01-05") + _shipped("not listed", "2021-01-05", "2021-03-05"))
    out = by_key(SU.subscription_cycle_adherence(frame(spark, TB.REGULARS, regulars), frame(spark, TB.ORDER_LINES, lines + lines[:3])),
                 "regular_sales")
    assert {k: (r["on_time"], r["late"], r["skipped"]) for k, r in out.items()} == {
        "changed": (2, 1, 0), "skips": (0, 1, 1), "undated": (1, 1, 0), "first only": (0, 0, 0), "none": (0, 0, 0)}
    assert out["undated"]["on_time_rate"] == 0.5 and out["none"]["on_time_rate"] is None


def test_due_shipments_follow_the_current_row(spark):
    rows = [
        _terms("old", "2015-01-01", 7, goods="A", next_ship_date=d("2015-01-03")),
        _terms("soon", "2021-01-01", 20, goods="B", next_ship_date=d("2021-06-16")),
        _terms("today", "2021-01-01", 15, goods="C", next_ship_date=d("2021-06-15")),
        _terms("once", "2021-01-01", 0, goods="D", next_ship_date=d("2021-07-15")),
        _terms("undated", "2021-01-01", 10, goods="E"),
        _terms("paused", "2021-01-01", 1, goods="F", next_ship_date=d("2021-06-16")), _terms("paused", "2021-06-15T20:00:00", 1, "休止"),
        _terms("closed", "2021-01-01", 1, goods="F", next_ship_date=d("2021-06-16")), _terms("closed", None, 1, "解約"),
        _terms("closes later", "2021-01-01", 30, goods="G", next_ship_date=d("2021-07-01")), _terms("closes later", "2021-06-16", 1, "解約"),
        _terms("tie", "2021-01-01", 30, goods="H", next_ship_date=d("2021-06-20")), _terms("tie", "2021-01-01", 40, goods="I", next_ship_date=d("2021-06-20")),
        _terms("not yet", "2021-06-16", 1, goods="F", next_ship_date=d("2021-06-16"))]
    plan = SU.subscription_shipment_plan(frame(spark, TB.REGULARS, rows + rows[:2]), d("2021-06-15"))
    due = {(r["goods"], r["due_date"].isoformat()): r["shipments"] for r in plan.collect()}
    assert due == {("A", f"2021-{day}"): 1 for day in ("06-19", "06-26", "07-03", "07-10")} | {
        ("B", "2021-06-16"): 1, ("B", "2021-07-06"): 1, ("C", "2021-06-30"): 1, ("C", "2021-07-15"): 1, ("D", "2021-07-15"): 1,
        ("G", "2021-07-01"): 1, ("I", "2021-06-20"): 1}


def test_percentiles_of_one_very_large_group(spark):
    r = random.Random(1)
    groups = {"large": [r.randrange(5000) for _ in range(20_000)], "same": [7] * 50, "few": [3, -1, 2], "one": [4]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in [*vs, None]], "g string, v long")
    got = by_key(exact_percentiles(df, ["g"], "v", [1, 25, 50, 90, 100], partitions=6), "g")
    for g, values in groups.items():
        ordered = sorted(values)
        for p in (1, 25, 50, 90, 100):
            assert got[g][f"p{p}"] == ordered[-(-p * len(ordered) // 100) - 1]


def test_every_line_is_accounted_for(spark, root):
    src, day = scan_sources(spark, root), d("2021-06-15")
    rows = order_mart_reconciliation(src.order_lines, src.customers, src.goods_work, day).collect()
    base = order_base_lines(src.order_lines, src.customers, src.goods_work, src.regulars, day).agg(F.count(F.lit(1)), F.sum("revenue")).first()
    assert sum(r["export_rows"] for r in rows) == src.order_lines.count()
    assert sum(r["mart_rows"] for r in rows) == base[0]
    assert abs(sum(r["mart_revenue"] or 0 for r in rows) - base[1]) < 1
    assert {r["outcome"] for r in rows} == {"cancelled", "returned", "future", "unknown_customer", "unknown_goods", "counted"}


def test_outcomes_take_the_first_reason(spark):
    day = ts("2021-05-02")
    lines = [{"id": i, "order_dt": day, "price": Decimal(110), "qty": 1.0, "customer": "c", "goods": "g", **more} for i, more in enumerate([
        {"cancel_dt": day, "return_dt": day}, {"return_dt": day, "customer": None}, {"order_dt": ts("2021-05-20"), "goods": None},
        {"customer": "C", "goods": "x"}, {"goods": None}, {}, {"qty": None}])]
    out = by_key(order_mart_reconciliation(
        frame(spark, TB.ORDER_LINES, lines + lines[5:6]), frame(spark, TB.CUSTOMERS, [{"customer": "c"}] * 2 + [{}]),
        frame(spark, TB.GOODS_WORK, [{"goods": "g"}] * 3), d("2021-05-10")), "outcome")
    assert {k: r["export_rows"] for k, r in out.items()} == {
        "cancelled": 1, "returned": 1, "future": 1, "unknown_customer": 1, "unknown_goods": 1, "counted": 3}
    assert (out["counted"]["lines"], out["counted"]["revenue"], out["counted"]["mart_rows"], out["counted"]["mart_revenue"]) == (2, 100.0, 18, 1200.0)
    assert (out["future"]["revenue"], out["future"]["mart_rows"], out["future"]["mart_revenue"]) == (100.0, 0, None)
