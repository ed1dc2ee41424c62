"""Hand-worked cases of restated revenue, subscription movements, coupon reminders and repeated trial kits."""

from decimal import Decimal

from tsumiki.operators.subscriptions import current_terms, subscription_movements
from tsumiki.plans.restatement import revenue_restatement
from tsumiki.sources import tables as TB

from helpers import d, frame, ts


def _line(id, shipped, recorded, qty=1.0, **more):
    return {"id": id, "order_id": f"o{id}", "customer": "a", "price": Decimal(100), "qty": qty, "order_dt": ts("2018-01-01"),
            "ship_dt": ts(shipped) if shipped else None, "created_at": ts(recorded) if recorded else None,
            "updated_at": ts("2018-01-01"), **more}


def test_books_are_restated_for_late_lines_and_returns(spark):
    lines = [_line(1, "2018-01-31T23:00", "2018-01-02"), _line(2, "2018-01-05", "2018-03-01", 2.0),  # recorded two closes late
             _line(3, "2018-01-05", "2018-01-05", 4.0, return_dt=ts("2018-02-28T23:59")),
             _line(4, "2018-01-05", "2018-01-05", 8.0, cancel_dt=ts("2018-01-31")),  # gone before the first close
             _line(5, None, "2018-01-05"), _line(6, "2018-01-05", None), _line(7, "2018-04-02", "2018-04-02"),
             _line(8, "2018-02-01", "2018-02-01", None)]
    feed = [{"id": 1, "changed_at": ts("2018-03-05"), "ship_dt": ts("2018-01-31T23:00"), "cancel_dt": ts("2018-03-05")}]
    books = revenue_restatement(frame(spark, TB.ORDER_LINES, lines + lines[:3]), frame(spark, TB.ORDER_LINE_CHANGES, feed), d("2018-04-29"))
    assert sorted(tuple(r) for r in books.collect()) == [
        (d("2018-01-01"), d("2018-01-31"), 2, 500.0, 500.0, 0.0),
        (d("2018-01-01"), d("2018-02-28"), 1, 100.0, 0.0, 400.0),
        (d("2018-01-01"), d("2018-03-31"), 1, 200.0, 200.0, 100.0),
        (d("2018-02-01"), d("2018-02-28"), 1, 0.0, 0.0, 0.0),
        (d("2018-02-01"), d("2018-03-31"), 1, 0.0, 0.0, 0.0)]
    assert revenue_restatement(frame(spark, TB.ORDER_LINES, []), frame(spark, TB.ORDER_LINE_CHANGES, []), d("2018-04-30")).count() == 0


def _terms(code, day, event="作成"):
    return {"regular_sales": code, "create_dt": ts(day) if day else None, "event": event, "cycle_days": 30}


def test_movements_compare_month_ends(spark):
    rows = [_terms("a", "2021-01-10"), _terms("a", "2021-02-01", "休止"), _terms("a", "2021-04-30T23:00", None), _terms("a", "2021-05-01", "解約"),
            _terms("within a month", "2021-02-01"), _terms("within a month", "2021-02-02", "解約"),
            _terms("undated end", "2021-01-10"), _terms("undated end", None, "解約"), _terms("undated", None), _terms("undated", "2021-02-10"),
            _terms("tie", "2021-04-10", "休止"), _terms("tie", "2021-04-10"), _terms("later", "2021-06-01")]
    regulars = frame(spark, TB.REGULARS, rows + rows[:4])
    out = [(r["month"].month, *r[1:]) for r in subscription_movements(regulars, d("2021-05-20")).orderBy("month").collect()]
    # month, running, started, resumed, paused, cancelled
    assert out == [(1, 1, 1, 0, 0, 0), (2, 1, 1, 0, 1, 0), (3, 1, 0, 0, 0, 0), (4, 2, 0, 1, 0, 0), (5, 1, 0, 0, 0, 1)]
    assert subscription_movements(regulars, d("2020-12-01")).count() == subscription_movements(regulars.limit(0), d("2021-05-01")).count() == 0
    # a row without an event does not pause
    assert current_terms(regulars, d("2021-04-30")).where("regular_sales = 'a'").first()["paused"] is False
