"""Subscription analyses: shipments delivered, kept to their cycle and due, and churn by start month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsumiki.config import DEFAULT, Config
from tsumiki.functions import expressions as E
from tsumiki.operators import lines as L
from tsumiki.operators.orders import distinct_lines


def subscription_lines(order_lines: DataFrame) -> DataFrame:
    """Valid lines shipped for a subscription."""
    return L.valid_order_lines(order_lines).where(
        F.col("regular_sales").isNotNull() & F.col("ship_dt").isNotNull() & (F.col("regular") > 0))


def subscription_shipments(regulars: DataFrame, order_lines: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per subscription: owner, contract start, delivered shipments, first/last shipment, cancellation."""
    subs = (regulars.where(F.col("regular_sales").isNotNull()).groupBy("regular_sales")
            .agg(F.min("customer").alias("customer"),
                 F.min("create_dt").alias("contract_start"),
                 F.max(F.col("event") == F.lit(cfg.subscription_cancel_event)).alias("cancelled")))
    shipped = distinct_lines(subscription_lines(order_lines), ["regular_sales", "order_id", "ship_dt"])
    per = (shipped.groupBy("regular_sales")
           .agg(F.count_distinct("order_id").alias("shipments"),
                F.min(F.to_date("ship_dt")).alias("first_ship_date"),
                F.max(F.to_date("ship_dt")).alias("last_ship_date")))
    return (subs.join(per, "regular_sales", "left")
            .select("regular_sales", "customer", "contract_start",
                    F.coalesce(F.col("shipments"), F.lit(0)).cast("long").alias("shipments"),
                    "first_ship_date", "last_ship_date", F.coalesce(F.col("cancelled"), F.lit(False)).alias("cancelled")))


def subscription_churn_by_cohort(shipments: DataFrame) -> DataFrame:
    """Subscriptions started per month, cancelled, and reaching three and six shipments."""
    return (shipments.groupBy(F.trunc(F.to_date("contract_start"), "month").alias("start_month"))
            .agg(F.count(F.lit(1)).alias("subscriptions"),
                 F.count_if(F.col("cancelled")).alias("cancelled"),
                 F.count_if(F.col("shipments") >= 3).alias("reached_3"),
                 F.count_if(F.col("shipments") >= 6).alias("reached_6")))


def subscription_cycle_adherence(regulars: DataFrame, order_lines: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per subscription, how many shipments came within the cycle agreed at the time, late, or after a skip.

    Each shipment day is compared with the one before. Its cycle is that of the
    latest history row up to the day (ties: the shortest), or without one the
    shortest of all rows. History and shipments are folded to days first, then
    one pass in order of the day gives each shipment the rows before it, so no
    subscription holds more rows than the calendar has days.
    """
    known = regulars.where(F.col("regular_sales").isNotNull())
    history = (known.where(F.col("create_dt").isNotNull()).groupBy("regular_sales", F.to_date("create_dt").alias("day"))
               .agg(F.max_by("cycle_days", F.struct("create_dt", -F.col("cycle_days"))).alias("cycle"),
                    F.max(F.col("event") == cfg.subscription_skip_event).alias("skip"), F.lit(False).alias("shipped")))
    shipped = (subscription_lines(order_lines).select("regular_sales", F.to_date("ship_dt").alias("day")).distinct()
               .withColumn("shipped", F.lit(True)))
    so_far = Window.partitionBy("regular_sales").orderBy(F.unix_date("day"))
    earlier = so_far.rangeBetween(Window.unboundedPreceding, -1)
    compared = history.unionByName(shipped, allowMissingColumns=True).select(
        "regular_sales", "day", "shipped",
        F.last("cycle", ignorenulls=True).over(so_far).alias("cycle"),
        F.max(F.when(F.col("skip"), F.col("day"))).over(so_far).alias("last_skip"),
        F.max(F.when(F.col("shipped"), F.col("day"))).over(earlier).alias("previous"))
    compared = compared.where(F.col("shipped") & F.col("previous").isNotNull())

    shortest = known.groupBy("regular_sales").agg(F.min("cycle_days").alias("shortest"))
    on_time = F.datediff("day", "previous") <= F.coalesce("cycle", "shortest")
    skipped = F.coalesce(F.col("last_skip") > F.col("previous"), F.lit(False))
    counts = (shortest.join(compared, "regular_sales", "left").groupBy("regular_sales")
              .agg(F.count_if(on_time).alias("on_time"), F.count_if(~on_time & ~skipped).alias("late"),
                   F.count_if(~on_time & skipped).alias("skipped")))
    shipments = F.col("on_time") + F.col("late") + F.col("skipped")
    return counts.withColumn("on_time_rate", F.when(shipments > 0, F.col("on_time") / shipments))


def _pauses(cfg: Config) -> Column:
    return F.coalesce(F.col("event") == cfg.subscription_pause_event, F.lit(False))


def current_terms(regulars: DataFrame, as_of: dt.date, cfg: Config = DEFAULT) -> DataFrame:
    """Per subscription code, whether it is closed or paused at the end of ``as_of``, and its current row.

    The current row is the latest up to ``as_of`` (ties: the latest next
    shipment, the longest cycle, the largest SKU), null before the first. A
    cancellation without a time closes the subscription at all times.
    """
    known = F.to_date("create_dt") <= E.as_date(as_of)
    closes = (F.col("event") == cfg.subscription_cancel_event) & (F.col("create_dt").isNull() | known)
    latest = F.max(F.when(known, F.struct("create_dt", _pauses(cfg).alias("paused"))))
    return (regulars.where(F.col("regular_sales").isNotNull()).groupBy("regular_sales")
            .agg(F.coalesce(F.max(closes), F.lit(False)).alias("closed"), latest.alias("latest"),
                 F.max(F.when(known, F.struct("create_dt", "next_ship_date", "cycle_days", "goods"))).alias("terms"))
            .select("regular_sales", "closed", F.col("latest.paused").alias("paused"), "terms"))


def subscription_shipment_plan(regulars: DataFrame, as_of: dt.date, days: int = 30, cfg: Config = DEFAULT) -> DataFrame:
    """Shipments due per SKU and day in the ``days`` after ``as_of``.

    The first date inside the horizon follows from the rhythm by division, so a
    subscription that began years ago costs no more than a new one.
    """
    running = current_terms(regulars, as_of, cfg).where(~F.col("closed") & ~F.col("paused")).select("terms.*")
    first, last = E.as_date(as_of + dt.timedelta(days=1)), E.as_date(as_of + dt.timedelta(days=days))
    cycle, upcoming = F.col("cycle_days"), F.col("next_ship_date")
    repeats = cycle >= 1
    skipped = F.greatest(F.lit(0), F.ceil(F.datediff(first, upcoming) / F.when(repeats, cycle)).cast("int"))
    start = F.when(repeats, F.date_add(upcoming, skipped * cycle)).otherwise(upcoming)
    more = F.when(repeats, F.floor(F.datediff(last, "start") / F.when(repeats, cycle)).cast("int")).otherwise(0)
    due = (running.withColumn("start", start).where(F.col("start").between(first, last))
           .select("goods", "start", "cycle_days", F.explode(F.sequence(F.lit(0), more)).alias("n")))
    return (due.groupBy("goods", F.expr("date_add(start, n * cycle_days)").alias("due_date"))
            .agg(F.count(F.lit(1)).alias("shipments")))


def subscription_movements(regulars: DataFrame, last_month: dt.date, cfg: Config = DEFAULT) -> DataFrame:
    """Running subscriptions at each month end up to ``last_month``, and how many started, resumed, paused and were cancelled.

    A subscription's standing changes only in months with rows of its history.
    These are folded to one row per month, and each is compared with the one
    before. A cancellation without a time holds at all times. Months without
    changes are listed too.
    """
    month = F.trunc(F.to_date("create_dt"), "month")
    months = (regulars.where(F.col("regular_sales").isNotNull()).groupBy("regular_sales", month.alias("month"))
              .agg(F.max(F.struct("create_dt", _pauses(cfg).alias("paused"))).alias("latest"),
                   F.coalesce(F.max(F.col("event") == cfg.subscription_cancel_event), F.lit(False)).alias("closes")))
    so_far = Window.partitionBy("regular_sales").orderBy(F.asc_nulls_first("month"))
    standing = (F.when(F.max("closes").over(so_far), "closed").when(F.col("month").isNull(), "none")
                .when(F.col("latest.paused"), "paused").otherwise("running"))
    steps = months.select("regular_sales", "month", standing.alias("now")).withColumn("before", F.lag("now", 1, "none").over(so_far))

    def moved(before: str, now: str) -> Column:
        return F.count_if((F.col("before") == before) & (F.col("now") == now))

    counts = steps.groupBy("month").agg(
        moved("none", "running").alias("started"), moved("paused", "running").alias("resumed"),
        moved("running", "paused").alias("paused"), moved("running", "closed").alias("cancelled"))
    last = F.trunc(E.as_date(last_month), "month")
    calendar = (regulars.agg(F.min(month).alias("first")).where(F.col("first") <= last)
                .select(F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month")))
    names = ["started", "resumed", "paused", "cancelled"]
    listed = calendar.join(counts, "month", "left").select("month", *[F.coalesce(c, F.lit(0)).alias(c) for c in names])
    change = F.col("started") + F.col("resumed") - F.col("paused") - F.col("cancelled")
    # one row for each calendar month, so one task can add them up
    return listed.select("month", F.sum(change).over(Window.orderBy("month")).alias("running"), *names)
