"""Net revenue of each shipping month as the books showed it at every later month end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsumiki.config import DEFAULT, Config
from tsumiki.functions import expressions as E
from tsumiki.operators.orders import priced
from tsumiki.plans.loads import latest_line_state


def revenue_restatement(order_lines: DataFrame, changes: DataFrame, as_of: dt.date, cfg: Config = DEFAULT) -> DataFrame:
    """Per shipping month and month end up to ``as_of``: lines, revenue, and what came and went since the month end before.

    A line enters the books in the month in which it is both shipped and
    recorded, and leaves them in that of its cancellation or return. These two
    events are all that each line contributes; they are summed per month first,
    and running sums over the few months give the books at every close. A line
    that leaves in the month it enters is never seen, nor is one without a
    shipping or recording time.
    """
    current = latest_line_state(priced(order_lines, cfg), changes, of_line=["created_at", "revenue"])
    enters = F.trunc(F.to_date(F.greatest("ship_dt", "created_at")), "month")
    leaves = F.trunc(F.to_date(F.least("cancel_dt", "return_dt")), "month")
    seen = F.col("ship_dt").isNotNull() & F.col("created_at").isNotNull() & (leaves.isNull() | (enters < leaves))
    last_month = (as_of + dt.timedelta(days=1)).replace(day=1) - dt.timedelta(days=1)  # the last close
    events = (current.where(seen)
              .select(F.trunc(F.to_date("ship_dt"), "month").alias("ship_month"), "revenue",
                      F.inline(F.array(F.struct(enters.alias("month"), F.lit(1).alias("step")), F.struct(leaves.alias("month"), F.lit(-1).alias("step")))))
              .where(F.col("month") <= E.as_date(last_month)))
    moved = events.groupBy("ship_month", "month").agg(
        F.sum("step").alias("step"),
        F.coalesce(F.sum(F.when(F.col("step") > 0, F.col("revenue"))), F.lit(0.0)).alias("added"),
        F.coalesce(F.sum(F.when(F.col("step") < 0, F.col("revenue"))), F.lit(0.0)).alias("removed"))

    in_order = Window.partitionBy("ship_month").orderBy("month")
    following = F.coalesce(F.lead("month").over(in_order), F.add_months(F.trunc(E.as_date(last_month), "month"), 1))
    books = moved.select("ship_month", "month", "added", "removed", F.sum("step").over(in_order).alias("lines"),
                         F.sum(F.col("added") - F.col("removed")).over(in_order).alias("revenue"),
                         F.months_between(following, "month").cast("int").alias("closes"))
    # months in which nothing moved show the same books again
    repeated = books.select("*", F.explode(F.sequence(F.lit(0), F.col("closes") - 1)).alias("later"))
    fresh = F.col("later") == 0
    return repeated.select("ship_month", F.last_day(F.add_months("month", F.col("later"))).alias("close"), "lines", "revenue",
                           F.when(fresh, F.col("added")).otherwise(0.0).alias("added"),
                           F.when(fresh, F.col("removed")).otherwise(0.0).alias("removed"))
