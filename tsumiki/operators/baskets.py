"""Basket analyses: SKU pair co-occurrence, association rules and sketches.

A basket is the set of distinct SKUs among the valid lines of one order.
Pair counts are folded per task: each basket's SKU set (bounded by the
product catalogue, not by the data) expands into its sorted pairs inside the
same pipelined stage as a map-side partial count, so only per-task pair
totals reach the shuffle, at most one row per SKU pair and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsumiki.operators import lines as L
from tsumiki.operators.orders import distinct_lines


def order_baskets(order_lines: DataFrame) -> DataFrame:
    """One row per order with valid lines: its sorted set of distinct non-null SKUs."""
    # copies of a line add nothing to a set, so they need no removal of their own
    lines = L.valid_order_lines(order_lines).where(F.col("order_id").isNotNull() & F.col("id").isNotNull())
    return (lines.groupBy("order_id")
            .agg(F.sort_array(F.collect_set("goods")).alias("items")))


def _sorted_pairs(items):
    """All pairs (a, b) with a before b of a sorted array, as an array of structs."""
    return F.flatten(F.transform(items, lambda a, i: F.transform(
        F.slice(items, i + 2, F.greatest(F.size(items) - i - 1, F.lit(0))),
        lambda b: F.struct(a.alias("goods_a"), b.alias("goods_b")))))


def pair_counts(baskets: DataFrame) -> DataFrame:
    """Number of baskets holding each unordered SKU pair."""
    pairs = baskets.where(F.size("items") > 1).select(F.explode(_sorted_pairs(F.col("items"))).alias("p"))
    return pairs.groupBy("p.goods_a", "p.goods_b").agg(F.count(F.lit(1)).alias("orders"))


def product_pair_cooccurrence(order_lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """SKU pairs bought together in at least ``min_orders`` orders."""
    return pair_counts(order_baskets(order_lines)).where(F.col("orders") >= min_orders)


def association_rules(order_lines: DataFrame, min_orders: int = 3, min_confidence: float = 0.1) -> DataFrame:
    """Rules a -> b with support, confidence and lift from order baskets."""
    # stored once in the checkpoint folder: the basket count, SKU counts and pair counts all read it
    baskets = order_baskets(order_lines).checkpoint()
    n_baskets = F.lit(baskets.count()).cast("double")
    singles = (baskets.select(F.explode("items").alias("goods"))
               .groupBy("goods").agg(F.count(F.lit(1)).alias("n_item")))
    pairs = pair_counts(baskets).where(F.col("orders") >= min_orders)
    both = pairs.select(F.col("goods_a").alias("antecedent"), F.col("goods_b").alias("consequent"), "orders") \
        .unionByName(pairs.select(F.col("goods_b").alias("antecedent"), F.col("goods_a").alias("consequent"),
                                  "orders"))
    ante = singles.select(F.col("goods").alias("antecedent"), F.col("n_item").alias("n_a"))
    cons = singles.select(F.col("goods").alias("consequent"), F.col("n_item").alias("n_b"))
    rules = both.join(ante, "antecedent").join(cons, "consequent")
    conf = F.col("orders") / F.col("n_a")
    return (rules.where(conf >= min_confidence)
            .select("antecedent", "consequent", "orders",
                    (F.col("orders") / n_baskets).alias("support"),
                    conf.alias("confidence"),
                    (conf / (F.col("n_b") / n_baskets)).alias("lift")))


def approx_distinct_buyers(order_lines: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Approximate distinct buyers per SKU and shipping month (HyperLogLog sketches, small for small groups).

    Copies of a line carry the same customer, so no de-duplication is needed:
    the sketch itself ignores repeats.
    """
    lines = L.valid_order_lines(order_lines).where(
        F.col("ship_dt").isNotNull() & F.col("goods").isNotNull() & F.col("customer").isNotNull())
    return (lines.groupBy("goods", F.trunc(F.to_date("ship_dt"), "month").alias("ship_month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer", log2_buckets)).alias("buyers_estimate")))


def approx_order_value_quantiles(order_summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per order month."""
    orders = order_summary.where(F.col("net_revenue").isNotNull())
    q = F.percentile_approx("net_revenue", [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy(F.trunc("order_date", "month").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("order_month", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_top_goods(order_lines: DataFrame, share: float = 0.01) -> DataFrame:
    """SKUs above ``share`` of each order year's lines, with their line counts.

    The key space (years x catalogue) is small, so exact counts with a
    map-side partial aggregate are cheaper than a heavy-hitter sketch and
    trivially within any error bound.
    """
    lines = distinct_lines(L.valid_order_lines(order_lines).where(F.col("goods").isNotNull()),
                           ["goods", "order_dt"])
    per = lines.groupBy(F.year("order_dt").alias("order_year"), "goods").agg(
        F.count(F.lit(1)).alias("lines_estimate"))
    years = per.groupBy("order_year").agg(F.sum("lines_estimate").alias("_year_lines"))
    return (per.join(years, "order_year")
            .where(F.col("lines_estimate") >= F.col("_year_lines") * share)
            .select("order_year", "goods", "lines_estimate"))
