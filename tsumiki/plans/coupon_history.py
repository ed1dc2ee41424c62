"""Which coupons each customer was shown, for every day of a range.

A coupon can fill a slot from the day it was issued to the day it expires. The
days on which a slot changes hands are found once per customer, by sweeping
over these intervals in order of their first day; only the result is spread
over the days. Building the coupon mart once a day would rank every coupon on
each day of its life.

Coupons of one customer with the same first and last day rank the same on every
day, so only as many as there are slots can ever be shown. That bounds what a
task holds for a customer by the calendar, whatever the number of coupons.
"""

from __future__ import annotations

import datetime as dt
from bisect import insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsumiki.config import DEFAULT, Config
from tsumiki.functions import expressions as E
from tsumiki.operators.coupons import is_birthday

SHOWN = ["coupon_event_name", "s_dt", "expires_dt"]
#: Slot periods that a task hands on at a time.
PERIODS = 50_000


def coupon_slot_history(customers: DataFrame, coupons: DataFrame, first_day: dt.date, last_day: dt.date,
                        cfg: Config = DEFAULT) -> DataFrame:
    """(as_of, customer, slot, coupon_event_name, s_dt, expires_dt) for each day, customer code and filled slot.

    Slot ``hb`` holds the soonest-expiring birthday coupon, ``1``, ``2``... the
    soonest-expiring others, ties in order of the coupon id. A day knows only
    coupons issued and customers registered by then. Copied coupon rows count
    as coupons of their own, copied customer rows do not. Null codes, expiries
    and campaign codes fill no slot; null issue and registration times are never
    reached. An empty range gives no rows.
    """
    lo, hi = E.as_date(first_day), E.as_date(last_day)
    registered = (customers.where(F.col("customer").isNotNull()).groupBy("customer")
                  .agg(F.min(F.to_date("registered_at")).alias("registered")))
    birthday = is_birthday(F.col("coupon_event"), cfg)
    valid = (coupons.where((F.col("expires_dt") >= lo) & (F.to_date("issued_at") <= hi) & birthday.isNotNull())
             .select("customer", "coupon", birthday.alias("is_birthday"), F.to_date("issued_at").alias("issued"), *SHOWN)
             .join(registered.where(F.col("registered") <= hi), "customer")
             .withColumn("start", F.greatest("issued", "registered", lo)).where(F.col("start") <= F.col("expires_dt")))
    alike = Window.partitionBy("customer", "is_birthday", "start", "expires_dt").orderBy("coupon", "coupon_event_name", "s_dt")
    few = valid.withColumn("_n", F.row_number().over(alike)).where(F.col("_n") <= cfg.coupons.other_slots)
    slots = (few.select("customer", "is_birthday", "start", "coupon", *SHOWN)
             .repartition("customer", "is_birthday").sortWithinPartitions("customer", "is_birthday", "start")
             .mapInArrow(lambda batches: _sweep(batches, cfg.coupons.other_slots),
                         "customer string, slot string, coupon_event_name string, s_dt date, expires_dt date, since date, until date"))
    day = F.explode(F.sequence("since", F.least("until", hi)))
    return slots.where(F.col("since") <= hi).select(day.alias("as_of"), "customer", "slot", *SHOWN)


def _sweep(batches: Iterator[pa.RecordBatch], other_slots: int) -> Iterator[pa.RecordBatch]:
    """The periods in which each slot holds one coupon, from coupons sorted by customer, class and first day."""
    found: list[tuple] = []
    key, group = None, []
    for batch in batches:
        for row in zip(*[column.to_pylist() for column in batch.columns]):
            if row[:2] != key:
                found += _periods(key, group, other_slots)
                key, group = row[:2], []
                if len(found) >= PERIODS:
                    yield _table(found)
                    found = []
            group.append(row[2:])
    yield _table(found + _periods(key, group, other_slots))


def _table(found: list[tuple]) -> pa.RecordBatch:
    types = {"customer": pa.string(), "slot": pa.string(), "coupon_event_name": pa.string(), "s_dt": pa.date32(),
             "expires_dt": pa.date32(), "since": pa.date32(), "until": pa.date32()}
    columns = zip(*found) if found else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))


def _periods(key: tuple | None, coupons: list[tuple], other_slots: int) -> list[tuple]:
    """Slot periods of one customer and class; ``coupons`` are (start, coupon, name, s_dt, expires), sorted by start."""
    if not coupons:
        return []
    customer, birthday = key
    names = ["hb"] if birthday else [str(n) for n in range(1, other_slots + 1)]
    one_day, out = dt.timedelta(days=1), []
    valid: list[tuple] = []  # (expires, coupon, number), soonest first
    shown: list[tuple | None] = [None] * len(names)  # what each slot holds, and since when
    at, today = 0, coupons[0][0]
    while True:
        while at < len(coupons) and coupons[at][0] <= today:
            insort(valid, (coupons[at][4], -1 if coupons[at][1] is None else coupons[at][1], at))
            at += 1
        expired = 0
        while expired < len(valid) and valid[expired][0] < today:
            expired += 1
        del valid[:expired]
        for n, name in enumerate(names):
            now = valid[n][2] if n < len(valid) else None
            before = shown[n]
            if before is None or before[0] != now:
                if before is not None and before[0] is not None:
                    _, _, event_name, s_dt, expires = coupons[before[0]]
                    out.append((customer, name, event_name, s_dt, expires, before[1], today - one_day))
                shown[n] = (now, today)
        upcoming = [coupons[at][0]] if at < len(coupons) else []
        if valid:
            upcoming.append(valid[0][0] + one_day)
        if not upcoming:
            return out
        today = min(upcoming)
