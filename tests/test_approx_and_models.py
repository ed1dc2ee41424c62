"""Approximate jobs against exact brute force, and model quality on held-out data."""

import datetime as dt
import math
from decimal import Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tsumiki.operators import lines as L
from tsumiki.operators import orders as O
from tsumiki.plans import jobs
from tsumiki.sources.tables import GOODS_WORK


def test_approx_distinct_buyers_within_bounds(spark, root, duck):
    est = {(r["goods"], r["ship_month"]): r["buyers_estimate"] for r in jobs.approx_distinct_buyers(spark, root).collect()}
    exact = {(g, m): c for g, m, c in duck.execute("""
        SELECT goods, CAST(date_trunc('month', ship_dt) AS DATE), count(DISTINCT customer) FROM order_lines
        WHERE cancel_dt IS NULL AND return_dt IS NULL AND ship_dt IS NOT NULL AND goods IS NOT NULL
          AND customer IS NOT NULL GROUP BY 1, 2""").fetchall()}
    assert set(est) == set(exact)
    close = sum(abs(est[k] - c) <= 0.10 * c for k, c in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(est[k] - c) <= 0.25 * c for k, c in exact.items())
    assert all(abs(est[k] - c) <= 2 for k, c in exact.items() if c <= 100)


def test_approx_order_value_quantiles_hit_nearby_ranks(spark, root):
    summary = jobs.order_summary(spark, root).where(F.col("net_revenue").isNotNull())
    by_month = {}
    for r in summary.select(F.trunc("order_date", "month").alias("m"), "net_revenue").collect():
        by_month.setdefault(r["m"], []).append(r["net_revenue"])
    for r in jobs.approx_order_value_quantiles(spark, root).collect():
        values = sorted(by_month[r["order_month"]])
        n = len(values)
        assert r["orders"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_large_exports_are_grouped_by_order_in_more_parts(spark, root, monkeypatch):
    lines = jobs._lines(spark, root)
    few = sorted(O.order_summary(lines).select("order_id", "lines", "qty").collect())
    monkeypatch.setattr(O, "TASK_BYTES", 10_000)
    assert O.distinct_order_lines(lines, ["qty"]).rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(O.order_summary(lines).select("order_id", "lines", "qty").collect()) == few


def test_approx_top_goods_keeps_heavy_and_drops_light(spark, root, duck):
    got = {(r["order_year"], r["goods"]): r["lines_estimate"] for r in jobs.approx_top_goods(spark, root).collect()}
    rows = duck.execute("""
        WITH v AS (SELECT DISTINCT id, goods, order_dt FROM order_lines
                   WHERE cancel_dt IS NULL AND return_dt IS NULL AND goods IS NOT NULL AND id IS NOT NULL)
        SELECT year(order_dt), goods, count(*), sum(count(*)) OVER (PARTITION BY year(order_dt)) FROM v
        GROUP BY 1, 2""").fetchall()
    for year, goods, c, total in rows:
        if c >= 0.01 * total:
            assert abs(got[(year, goods)] - c) <= 0.002 * total
        if c < 0.005 * total:
            assert (year, goods) not in got


def _auc(pred, labels, score_col):
    lab = pred.sparkSession.createDataFrame(labels, ["_k", "label"])
    key = pred.columns[0]
    df = pred.join(lab, pred[key] == lab["_k"]).withColumn("label", F.col("label").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol="label").evaluate(df)


def test_churn_model_ranks_churners_first(spark, root, duck):
    pred = jobs.churn_model(spark, root).cache()
    back = {r[0] for r in duck.execute("""
        SELECT DISTINCT customer FROM order_lines WHERE cancel_dt IS NULL AND return_dt IS NULL
          AND CAST(order_dt AS DATE) > DATE '2021-03-31' AND CAST(order_dt AS DATE) <= DATE '2021-09-27'""").fetchall()}
    labels = [(r["customer"], 0 if r["customer"] in back else 1) for r in pred.select("customer").collect()]
    probs = [r["churn_probability"] for r in pred.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert _auc(pred, labels, "churn_probability") >= 0.65


def test_churn_model_scores_exactly_the_recent_buyers(spark, root):
    mart = jobs.customer_order_milestones(spark, root, as_of=jobs.CHURN_AS_OF)
    eligible = mart.where(F.col("last_ship_date").between(F.date_sub(F.lit(jobs.CHURN_AS_OF), 364),
                                                          F.lit(jobs.CHURN_AS_OF)))
    got = jobs.churn_model(spark, root)
    assert sorted(r[0] for r in got.select("customer").collect()) == sorted(
        r[0] for r in eligible.select("customer").collect())


def test_coupon_redemption_model_beats_chance(spark, root, duck):
    pred = jobs.coupon_redemption_model(spark, root).cache()
    labels = duck.execute("""SELECT DISTINCT coupon, CAST(used AS INTEGER) FROM coupons
                             WHERE used IS NOT NULL AND issued_at >= TIMESTAMP '2021-01-01'""").fetchall()
    assert pred.count() == duck.execute(
        "SELECT count(DISTINCT coupon) FROM coupons WHERE issued_at >= TIMESTAMP '2021-01-01'").fetchone()[0]
    assert _auc(pred, labels, "redeem_probability") >= 0.6


def test_recommendations_skip_bought_goods(spark, root):
    recs = jobs.goods_recommendations(spark, root)
    lines = L.valid_order_lines(jobs._lines(spark, root)).select("customer", "goods").distinct()
    assert recs.join(lines, ["customer", "goods"]).count() == 0
    assert recs.where(F.col("rank") > 5).count() == 0


def test_clusters_cover_buyers(spark, root):
    clusters = jobs.customer_clusters(spark, root)
    assert clusters.count() == jobs.customer_frequency_rank(spark, root).count()


def test_revenue_forecast_holds_for_the_following_year(spark, root):
    forecast = {r["customer"]: r["forecast_revenue"] for r in jobs.ltv_forecast(spark, root, as_of=dt.date(2020, 9, 30)).collect()}
    lines = O.valid_distinct_lines(jobs._lines(spark, root), ["customer"])
    year = lines.where(F.col("order_date").between(dt.date(2020, 10, 1), dt.date(2021, 9, 30)))
    spent = {r[0]: r[1] or 0.0 for r in year.groupBy("customer").agg(F.sum("revenue")).collect()}
    pairs = sorted((f, spent.get(c, 0.0)) for c, f in forecast.items())
    mean = sum(s for _, s in pairs) / len(pairs)
    error = sum(abs(f - s) for f, s in pairs)
    assert error < 0.8 * sum(abs(mean - s) for _, s in pairs)
    # nine in ten buyers spend ordinary sums; their forecasts must add up to about what they spent
    usual = pairs[:len(pairs) * 9 // 10]
    assert 0.7 < sum(f for f, _ in usual) / sum(s for _, s in usual) < 1.4
