"""Coupon operators: eligibility, birthday class, expiry ranking and slot layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsumiki.config import DEFAULT, Config
from tsumiki.functions import expressions as E
from tsumiki.operators.ranking import spread_row_number

PROFILE_COLUMNS = ["guid", "customer", "line_id", "birth", "skin_type", "skin_trouble", "point", "expires_dt"]
SLOT_FIELDS = ["coupon_event_name", "s_dt", "expires_dt", "used"]


def customer_profile(customers: DataFrame) -> DataFrame:
    """The eight profile columns that lead the coupon mart, unchanged."""
    return customers.select(*PROFILE_COLUMNS)


def unexpired_coupons(coupons: DataFrame, as_of: dt.date) -> DataFrame:
    """Coupons expiring on or after ``as_of``; used and not-yet-started ones are kept."""
    return coupons.where(F.col("expires_dt") >= E.as_date(as_of))


def is_birthday(coupon_event, cfg: Config = DEFAULT):
    """True for birthday campaign codes (case-sensitive prefix), null for a null code."""
    return coupon_event.startswith(cfg.coupons.birthday_prefix)


def coupon_class(coupons: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    return coupons.select("coupon", "coupon_event", is_birthday(F.col("coupon_event"), cfg).alias("is_birthday"))


def eligible_coupons(coupons: DataFrame, as_of: dt.date, cfg: Config = DEFAULT) -> DataFrame:
    """Unexpired coupons in either class, with ``is_birthday``; null codes are in neither."""
    return (unexpired_coupons(coupons, as_of)
            .withColumn("is_birthday", is_birthday(F.col("coupon_event"), cfg))
            .where(F.col("is_birthday").isNotNull()))


def coupon_rank(coupons: DataFrame, as_of: dt.date, cfg: Config = DEFAULT) -> DataFrame:
    """Numbers each (customer, class) group's eligible coupons 1, 2, 3... by expiry.

    Ties on expiry are broken by coupon id. A group can be very large (all
    coupons of unknown customers share the null code, and campaign coupons
    share expiry dates), so the numbering is spread over range partitions
    instead of sorting a group in one task.
    """
    elig = eligible_coupons(coupons, as_of, cfg).select("coupon", "customer", "coupon_event", "expires_dt",
                                                         "is_birthday")
    return spread_row_number(elig, ["customer", "is_birthday"], ["expires_dt", "coupon"]).select(
        "coupon", "customer", "coupon_event", "expires_dt", "is_birthday", "row_no")


def top_coupons(coupons: DataFrame, as_of: dt.date, cfg: Config = DEFAULT) -> DataFrame:
    """Birthday rank 1 and other ranks 1..k per customer (k = other slots).

    The rank filter is a literal bound, which Spark turns into a group limit
    applied before the shuffle, so every map task forwards at most k rows per
    group however many coupons the group holds.
    """
    k = cfg.coupons.other_slots
    w = Window.partitionBy("customer", "is_birthday").orderBy("expires_dt", "coupon")
    ranked = eligible_coupons(coupons, as_of, cfg).withColumn("row_no", F.row_number().over(w))
    top = ranked.where(F.col("row_no") <= k).where(~F.col("is_birthday") | (F.col("row_no") == 1))
    return top.select("customer", "is_birthday", F.col("row_no").cast("long").alias("row_no"),
                      "coupon", "coupon_event_name", "s_dt", "expires_dt", "used")


def coupon_slots(customers: DataFrame, top: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Lays the chosen coupons side by side on every customers row.

    One aggregate per customer code picks each slot's fields, then a single
    left join keeps every customers row (copies stay copies).
    """
    slots = [(True, 1, "hb_coupon_event_name", "hb_coupon_s_dt", "hb_coupon_expires_dt", "hb_coupon_used")]
    slots += [(False, n, f"coupon_event_name_{n}", f"coupon_s_dt_{n}", f"coupon_expires_dt_{n}", f"coupon_used_{n}")
              for n in range(1, cfg.coupons.other_slots + 1)]
    aggs = []
    for birthday, n, *names in slots:
        # exactly one coupon holds a given (class, rank) slot of a customer
        pick = (F.col("is_birthday") == F.lit(birthday)) & (F.col("row_no") == n)
        aggs += [F.max(F.when(pick, F.col(f))).alias(name) for f, name in zip(SLOT_FIELDS, names)]
    per_customer = top.where(F.col("customer").isNotNull()).groupBy("customer").agg(*aggs)
    out = customer_profile(customers).join(per_customer, "customer", "left")
    return out.select(*PROFILE_COLUMNS, *[name for _, _, *names in slots for name in names])


COUPON_MART_COLUMNS = PROFILE_COLUMNS + [
    "hb_coupon_event_name", "hb_coupon_s_dt", "hb_coupon_expires_dt", "hb_coupon_used",
    "coupon_event_name_1", "coupon_s_dt_1", "coupon_expires_dt_1", "coupon_used_1",
    "coupon_event_name_2", "coupon_s_dt_2", "coupon_expires_dt_2", "coupon_used_2",
]


def customer_coupon_mart(customers: DataFrame, coupons: DataFrame, as_of: dt.date,
                         cfg: Config = DEFAULT) -> DataFrame:
    """Each customers row with its soonest-expiring birthday coupon and two other coupons."""
    return coupon_slots(customers, top_coupons(coupons, as_of, cfg), cfg)


def distinct_coupons(coupons: DataFrame) -> DataFrame:
    """One row per non-null coupon id (copies of a coupon are identical)."""
    return coupons.where(F.col("coupon").isNotNull()).dropDuplicates(["coupon"])


def coupon_usage_by_event(coupons: DataFrame, as_of: dt.date) -> DataFrame:
    """Issued, used and expired-unused coupons and the use rate per campaign code."""
    c = distinct_coupons(coupons.select("coupon", "coupon_event", "used", "expires_dt"))
    used = F.col("used")
    return (c.groupBy("coupon_event")
            .agg(F.count(F.lit(1)).alias("issued"),
                 F.count_if(used).alias("used"),
                 F.count_if(~F.coalesce(used, F.lit(False)) & (F.col("expires_dt") < E.as_date(as_of)))
                 .alias("expired_unused"))
            .withColumn("use_rate", F.col("used").cast("double") / F.col("issued")))


def birthday_coupon_gaps(customers: DataFrame, coupons: DataFrame, as_of: dt.date,
                         cfg: Config = DEFAULT) -> DataFrame:
    """Customers born in the month of ``as_of`` who hold no eligible birthday coupon."""
    holders = (eligible_coupons(coupons.select("customer", "coupon_event", "expires_dt"), as_of, cfg)
               .where(F.col("is_birthday")).select("customer"))
    born = (customers.where(F.col("customer").isNotNull() & F.col("birth").isNotNull()
                            & (F.month("birth") == F.month(E.as_date(as_of))))
            .select("customer", "birth", "line_id").dropDuplicates(["customer"]))
    return born.join(holders, "customer", "left_anti")
