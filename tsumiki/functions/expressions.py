"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls Python per row.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tsumiki.config import GoodsRules, TaxSchedule

PRICE = T.DecimalType(18, 4)


def as_date(value: dt.date | str | Column) -> Column:
    """A date literal (or a column passed through)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def net_unit_price(price: Column, order_date: Column, schedule: TaxSchedule) -> Column:
    """Tax-exclusive unit price: price / rate, rounded to whole yen in decimal.

    Periods are tested newest first; rounding is half away from zero and done
    in exact decimal arithmetic (a double would miss ties such as 1.65 / 1.1).
    Before the oldest period the price passes through with its fraction; a
    null order date also leaves the price unchanged.
    """
    expr = price.cast(PRICE)
    for start, rate, _ in reversed(schedule.periods):
        divided = F.round(price.cast(PRICE) / F.lit(Decimal(rate)), 0).cast(PRICE)
        expr = F.when(order_date >= F.lit(start), divided).otherwise(expr)
    return expr


def tax_period(order_date: Column, schedule: TaxSchedule) -> Column:
    """Name of the tax period an order date falls in."""
    expr = F.lit(schedule.untaxed_name)
    for start, _, name in reversed(schedule.periods):
        expr = F.when(order_date >= F.lit(start), F.lit(name)).otherwise(expr)
    return F.when(order_date.isNotNull(), expr)


def line_revenue(net_price: Column, qty: Column) -> Column:
    """Net unit price times quantity as a double; null when either is null."""
    return net_price.cast("double") * qty


def goods_type(category_medium: Column, regular_flg: Column, product_kbn: Column,
               rules: GoodsRules) -> Column:
    """Product class of a SKU; the first rule that holds wins.

    1. a trial category keeps its category name;
    2. a subscription SKU is its product class followed by the subscription label;
    3. samples are samples;
    4. base-makeup and 5. point-makeup categories get their full-size labels;
    otherwise the product class itself. A null tested value fails its rule.
    """
    return (F.when(category_medium.contains(rules.trial_marker), category_medium)
            .when(regular_flg == F.lit(rules.subscription_flag),
                  F.concat(product_kbn, F.lit(rules.subscription_suffix)))
            .when(product_kbn == F.lit(rules.sample), F.lit(rules.sample))
            .when(category_medium.isin(*rules.base_make_categories), F.lit(rules.base_make_label))
            .when(category_medium.isin(*rules.point_make_categories), F.lit(rules.point_make_label))
            .otherwise(product_kbn))


def contains_any(col: Column, fragments) -> Column:
    """True when ``col`` contains any fragment (null when ``col`` is null)."""
    out = None
    for frag in fragments:
        test = col.contains(frag)
        out = test if out is None else (out | test)
    return out


def sorted_list(values: Column, sep: str = ",") -> Column:
    """Distinct values joined in binary order, or null when there are none."""
    return F.when(F.size(values) > 0, F.array_join(F.sort_array(F.array_distinct(values)), sep))


def list_if(cond: Column, value: Column, sep: str = ",") -> Column:
    """Aggregate: distinct non-null ``value`` where ``cond`` holds, as a sorted list."""
    return sorted_list(F.collect_set(F.when(cond, value)), sep)


def sum_if(cond: Column, value: Column) -> Column:
    """Aggregate: sum of ``value`` where ``cond`` holds; null when nothing adds."""
    return F.sum(F.when(cond, value))


def in_month_of(day: Column, as_of: Column) -> Column:
    """``day`` is in the same calendar year and month as ``as_of``."""
    return F.trunc(day, "month") == F.trunc(as_of, "month")


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")
