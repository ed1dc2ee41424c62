"""Brings a stored order mart up to date with the status change feed.

Only buyers whose lines changed are computed anew. Every measure of the mart
depends on the buyer's own lines alone, so the mart of their changed lines
holds exactly the rows to put in place of the stored ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsumiki.config import DEFAULT, Config
from tsumiki.operators.joins import broadcast_if_small
from tsumiki.plans.order_mart import OrderMartPlan, customer_measures, customer_order_mart
from tsumiki.sources.snapshots import snapshot_path
from tsumiki.sources.tables import Sources
from tsumiki.sources.versioned import StoredTable

DATES = ["ship_dt", "cancel_dt", "return_dt"]
REPORTED = ["f_rank", "order_times", "last_ship_date", "days_from_last_purchase", "skincare_active", "make_active",
            "one_year_ltv", "two_year_ltv"]


def line_changes(order_lines: DataFrame, changes: DataFrame) -> DataFrame:
    """(id, customers, new_state) of the lines that a later change supersedes.

    A change counts if it is the latest of its line and strictly later than the
    line's own ``updated_at``. Only lines that the feed names are shuffled.
    """
    latest = changes.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct(*DATES), "changed_at").alias("new_state"), F.max("changed_at").alias("changed_at"))
    named = order_lines.select("id", "customer", "updated_at").join(broadcast_if_small(latest), "id")
    return (named.groupBy("id")
            .agg(F.max("updated_at").alias("updated_at"), F.max("changed_at").alias("changed_at"),
                 F.any_value("new_state").alias("new_state"), F.collect_set("customer").alias("customers"))
            .where(F.col("changed_at") > F.col("updated_at")).select("id", "customers", "new_state"))


def with_changes(order_lines: DataFrame, changed: DataFrame) -> DataFrame:
    """The lines with the dates of ``changed`` (from ``line_changes``) in place of their own; copies stay copies."""
    joined = order_lines.join(broadcast_if_small(changed.select("id", "new_state")), "id", "left")
    new = {c: F.when(F.col("new_state").isNotNull(), F.col(f"new_state.{c}")).otherwise(F.col(c)) for c in DATES}
    return joined.select(*[new[c].alias(c) if c in new else F.col(c) for c in order_lines.columns])


def update_order_mart(spark: SparkSession, src: Sources, as_of: dt.date, store: str, cfg: Config = DEFAULT) -> DataFrame:
    """Apply the change feed to the order mart of ``as_of`` under ``store``; returns the affected buyers.

    The mart is built from the lines as exported if it is not stored yet. Then
    the rows of buyers with a changed line are replaced or removed in one write,
    and all others stay as they are. Each run leaves the same table and returns
    the same rows, also after one that stopped on its way: (customer, change,
    measures), where ``change`` compares the exported lines with the changed
    ones: added, removed or updated.
    """
    table = StoredTable(spark, snapshot_path(f"{store}/customer_order_mart", as_of), ["customer"])
    if not table.exists():
        table.replace(customer_order_mart(src.order_lines, src.customers, src.goods_work, src.regulars, as_of, cfg))

    changed = line_changes(src.order_lines, src.order_line_changes).checkpoint()
    # stored, so that the join below can split the lines of very large accounts
    buyers = changed.select(F.explode("customers").alias("customer")).distinct().checkpoint()
    lines = src.order_lines.join(buyers, "customer", "left_semi").select(*src.order_lines.columns)
    new = customer_order_mart(with_changes(lines, changed), src.customers, src.goods_work, src.regulars, as_of, cfg).checkpoint()
    table.change(new, removed=buyers.join(new, "customer", "left_anti"))

    before = customer_measures(OrderMartPlan(lines, src.customers, src.goods_work, src.regulars, as_of, cfg), ["frequency"])
    both = (before.select("customer", F.lit(True).alias("was"))
            .join(new.select("customer", F.lit(True).alias("is"), *REPORTED), "customer", "full"))
    change = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed").otherwise("updated")
    return both.select("customer", change.alias("change"), *REPORTED)
