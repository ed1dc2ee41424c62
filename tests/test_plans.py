"""Physical-plan checks: the shapes that keep the jobs fast at scale."""

import datetime as dt

from tsumiki.operators import coupons as C
from tsumiki.plans import jobs
from tsumiki.plans import order_mart as M
from tsumiki.sources.tables import scan_sources

AS_OF = dt.date(2021, 6, 15)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_order_mart_has_no_python_and_no_expand(spark, root):
    src = scan_sources(spark, root)
    mart = M.customer_order_mart(src.order_lines, src.customers, src.goods_work, src.regulars, AS_OF)
    plan = _plan(mart)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # distinct-order counts go through an order-level aggregate, not the Expand rewrite
    opt = _optimized(mart)
    assert opt.count("Expand") <= 1


def test_order_mart_prunes_the_line_scan(spark, root):
    src = scan_sources(spark, root)
    mart = M.customer_order_mart(src.order_lines, src.customers, src.goods_work, src.regulars, AS_OF)
    plan = _plan(mart)
    assert "detail" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_valid_line_filter_reaches_the_scan(spark, root):
    plan = _plan(jobs.valid_order_lines(spark, root))
    assert "PushedFilters: [IsNull(cancel_dt), IsNull(return_dt)]" in plan


def test_top_coupons_limits_groups_before_the_shuffle(spark, root):
    src = scan_sources(spark, root)
    plan = _plan(C.top_coupons(src.coupons, AS_OF))
    assert "WindowGroupLimit" in plan


def test_coupon_mart_scans_coupons_once(spark, root):
    src = scan_sources(spark, root)
    opt = _optimized(C.customer_coupon_mart(src.customers, src.coupons, AS_OF))
    scans = [line for line in opt.splitlines() if "Relation" in line and "discount_yen" in line]
    assert len(scans) == 1


def test_base_lines_are_read_for_lines_ranks_and_day_counts_only(spark, root):
    opt = _optimized(jobs.order_base_lines(spark, root))
    scans = [line for line in opt.splitlines() if "Relation" in line and "line_no" in line]
    assert len(scans) == 3 and "Union" not in opt


def test_order_reports_shuffle_lines_once(spark, root):
    for job in (jobs.order_summary, jobs.basket_size_distribution):
        plan = _plan(job(spark, root))
        assert plan.count("hashpartitioning(order_id") == 1 and "hashpartitioning(id" not in plan


def test_order_mart_reads_the_lines_twice(spark, root, monkeypatch):
    src = scan_sources(spark, root)
    stored = []

    def checkpoint(df):
        stored.append(df)
        return spark.createDataFrame([], df.schema)

    monkeypatch.setattr(type(src.order_lines), "checkpoint", checkpoint)
    mart = M.customer_order_mart(src.order_lines, src.customers, src.goods_work, src.regulars, AS_OF)
    scans = [line for df in [*stored, mart] for line in _optimized(df).splitlines() if "Relation" in line and "line_no" in line]
    assert len(stored) == 2 and len(scans) == 2
