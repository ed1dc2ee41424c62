"""The customer order mart: recency, frequency, revenue, baskets and LTV per buyer.

Plan, designed so that no task ever holds all lines of one customer (the
shared guest account alone holds a tenth of them):

1. The product master is broadcast to the valid lines (left join, so that
   unknown SKUs still count toward the customer's order days). The whole mart
   first aggregates the lines to *purchases*, one row per (customer, order_date,
   ship_date, SKU), and stores them; cells, order days and baskets then come
   from these. Single measure families read the lines themselves.
2. Surviving purchases are aggregated into *cells*, one per (customer,
   order_date, ship_date): every measure but the baskets is additive, a min or
   a max. A customer has at most one cell per pair of calendar days, whatever
   its number of lines.
3. Order ranks and the running first-shipment anchor are window functions
   over the cells of a customer (bounded by the calendar). The windowed cells
   are already partitioned by customer, so their aggregate needs no shuffle.
4. Baskets are reduced to one row per (customer, SKU) that says in which of
   the basket windows the SKU was bought. Lists are built from these rows, so
   a customer never fills more of them than the catalogue has SKUs.
5. Distinct-order counts and the month's first-subscription revenue come from
   a second aggregate over the lines, of flags per (customer, order_id), so
   that the lines are read twice in all.
6. Customer codes listed k times in the customer table repeat each of their
   lines k times; this is one 1:1 join at the end that multiplies the sums.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsumiki.config import DEFAULT, Config
from tsumiki.functions import expressions as E
from tsumiki.operators import lines as L
from tsumiki.operators.joins import broadcast_if_small

BASKET_ATTRS = (("goods_type", "goods_type"), ("product_name", "product_name"),
                ("goods", "goods"), ("category_line", "goods_line"))
BASKET_WINDOWS = ("first", "second", "third", "one_year", "latest", "all")


def _month_bounds(as_of: dt.date) -> tuple[Column, Column]:
    start = as_of.replace(day=1)
    nxt = (start + dt.timedelta(days=32)).replace(day=1)
    return (F.lit(start.isoformat()).cast("timestamp_ntz"), F.lit(nxt.isoformat()).cast("timestamp_ntz"))


@dataclass
class OrderMartPlan:
    """Lazy pieces of the order mart for one ``as_of``; each is built on first use."""

    order_lines: DataFrame
    customers: DataFrame
    goods_work: DataFrame
    regulars: DataFrame
    as_of: dt.date
    cfg: Config = DEFAULT

    @property
    def as_of_col(self) -> Column:
        return E.as_date(self.as_of)

    @cached_property
    def goods(self) -> DataFrame:
        g = L.goods_with_type(self.goods_work, self.cfg).where(F.col("goods").isNotNull())
        return broadcast_if_small(g.select("goods", "goods_type", "product_kbn", "category_line",
                                           "product_name", F.lit(True).alias("_known_goods")))

    @cached_property
    def lines(self) -> DataFrame:
        """Valid lines with prices, dates, product attributes and a survival flag."""
        lines = L.valid_order_lines(self.order_lines).select(
            "order_id", "customer", "goods", "order_dt", "ship_dt", "qty", "price", "regular", "regular_sales")
        lines = L.with_net_price(lines, self.cfg)
        lines = lines.join(self.goods, "goods", "left")
        return lines.select(
            "*",
            F.to_date("ship_dt").alias("ship_date"),
            E.line_revenue(F.col("net_price"), F.col("qty")).alias("revenue"),
            self._survives().alias("surv"))

    @cached_property
    def purchases(self) -> DataFrame:
        """What cells, order days and baskets are made of: the lines, or what ``store_shared`` stored of them."""
        return self.lines

    def store_shared(self) -> None:
        """Store what several pieces of the whole mart read, so that all come from two passes over the lines."""
        lines = L.with_net_price(L.valid_order_lines(self.order_lines), self.cfg).select(
            "customer", "order_date", F.to_date("ship_dt").alias("ship_date"), "goods",
            E.line_revenue(F.col("net_price"), F.col("qty")).alias("revenue"))
        bought = lines.groupBy("customer", "order_date", "ship_date", "goods").agg(F.sum("revenue").alias("revenue"))
        with ThreadPoolExecutor(2) as both:
            bought, self.orders = both.map(lambda df: df.checkpoint(), [bought, self.orders])
        self.purchases = bought.join(self.goods, "goods", "left").withColumn("surv", self._survives())

    def _survives(self) -> Column:
        return F.coalesce(F.col("_known_goods") & (F.col("order_date") <= self.as_of_col), F.lit(False))

    @cached_property
    def cells(self) -> DataFrame:
        """Surviving purchases as one row per (customer, order_date, ship_date) with the measures folded in."""
        m, rev = self.cfg.mart, F.col("revenue")
        gt, kbn = F.col("goods_type"), F.col("product_kbn")
        aggs = [
            F.sum(rev).alias("rev"),
            E.sum_if(E.contains_any(gt, m.skincare_segment), rev).alias("rev_skincare"),
            E.sum_if(gt.contains(m.make_segment), rev).alias("rev_make"),
            E.sum_if(gt.contains(m.point_make_segment), rev).alias("rev_point_make"),
            E.sum_if(gt.contains(m.base_make_segment), rev).alias("rev_base_make"),
            E.sum_if(gt.contains(m.regular_segment), rev).alias("rev_regular"),
            F.max(kbn.contains(m.skincare_kbn)).alias("has_skincare"),
            F.max(kbn.contains(m.make_kbn)).alias("has_make"),
        ]
        aggs += [F.max(gt == F.lit(label)).alias(f"has_{name}") for name, label in m.trial_kits]
        return self.purchases.where(F.col("surv")).groupBy("customer", "order_date", "ship_date").agg(*aggs)

    @cached_property
    def ranked_cells(self) -> DataFrame:
        """Cells with their order-day rank and running first-ship anchor."""
        by_day = Window.partitionBy("customer").orderBy("order_date")
        return self.cells.select(
            "*",
            F.dense_rank().over(by_day).cast("long").alias("order_rank"),
            # default frame: all cells ordered on or before this cell's day, peers included
            F.min("ship_date").over(by_day).alias("ltv_anchor"))

    @cached_property
    def order_days(self) -> DataFrame:
        """Each customer's surviving order days with their rank and ``valid_days``.

        ``valid_days`` also counts the days whose lines all fall after the date
        cut-off or name unknown SKUs.
        """
        whole = Window.partitionBy("customer")
        days = (self.purchases.where(F.col("order_date").isNotNull())
                .groupBy("customer", "order_date").agg(F.max("surv").alias("surv")))
        return (days.withColumn("valid_days", F.count(F.lit(1)).over(whole)).where(F.col("surv"))
                .select("customer", "order_date", "valid_days",
                        F.row_number().over(whole.orderBy("order_date")).cast("long").alias("order_rank")))

    @cached_property
    def baskets(self) -> DataFrame:
        """The basket lists of each customer, from one row per (customer, SKU)."""
        m, rank = self.cfg.mart, F.col("order_rank")
        windows = {
            "first": rank == m.basket_days[0],
            "second": rank == m.basket_days[1],
            "third": rank == m.basket_days[2],
            "one_year": F.datediff(self.as_of_col, F.col("order_date")) < m.recent_basket_days,
            # no surviving day has the last rank if an order day was lost
            "latest": rank == F.col("valid_days"),
            "all": F.lit(True),
        }
        bought = self.purchases.where(F.col("surv")).select("customer", "order_date", "goods").distinct()
        skus = (bought.join(self.order_days, ["customer", "order_date"]).groupBy("customer", "goods")
                .agg(*[F.max(windows[w]).alias(f"in_{w}") for w in BASKET_WINDOWS]))
        return skus.join(self.goods, "goods").groupBy("customer").agg(
            *[E.list_if(F.col(f"in_{w}"), F.col(src)).alias(f"{w}_{dst}") for src, dst in BASKET_ATTRS for w in BASKET_WINDOWS])

    @cached_property
    def copies(self) -> DataFrame:
        return L.customer_copies(self.customers)

    @cached_property
    def order_tests(self) -> dict[str, Column]:
        """What an order has if one of its lines has it, by the name of the count of such orders."""
        m = self.cfg.mart
        kbn, name, line = F.col("product_kbn"), F.col("product_name"), F.col("category_line")
        return {
            "order_count_in_a_month": E.in_month_of(F.col("ship_date"), self.as_of_col),
            "make_order_times": kbn.contains(m.make_kbn),
            "make_product_order_time": kbn == F.lit(m.make_product_kbn),
            "skincare_order_times": kbn.contains(m.skincare_kbn),
            "skincare_product_order_time": kbn == F.lit(m.skincare_product_kbn),
            "regular_times": F.col("regular").cast("double") > 0,
            "skin_mois_times": (line == F.lit(m.moisture_line)) & name.contains(m.lotion),
            "skin_seramu_times": (line == F.lit(m.moisture_line)) & name.contains(m.serum),
            "mat_found_times": name == F.lit(m.matte_foundation),
            "ground_night_times": name == F.lit(m.night_foundation),
        }

    @cached_property
    def orders(self) -> DataFrame:
        """Surviving lines as one row per (customer, order_id) with the tests' results.

        An order's subscription shipments in the month of ``as_of`` have rows of
        their own, one per subscription code and ship time, with their revenue.
        """
        lo, hi = _month_bounds(self.as_of)
        shipment = F.when((F.col("ship_dt") >= lo) & (F.col("ship_dt") < hi) & F.col("regular_sales").isNotNull()
                          & F.col("goods_type").contains(self.cfg.mart.regular_segment), F.struct("regular_sales", "ship_dt"))
        return (self.lines.where(F.col("surv")).groupBy("customer", "order_id", shipment.alias("shipment"))
                .agg(*[F.max(c).alias(n) for n, c in self.order_tests.items()], F.sum("revenue").alias("revenue")))

    @cached_property
    def order_flags(self) -> DataFrame:
        """Distinct-order counts per customer."""
        orders = (self.orders.where(F.col("order_id").isNotNull()).groupBy("customer", "order_id")
                  .agg(*[F.max(n).alias(n) for n in self.order_tests]))
        return orders.groupBy("customer").agg(*[F.count_if(F.col(n)).alias(n) for n in self.order_tests])

    @cached_property
    def first_regular_revenue(self) -> DataFrame:
        """Revenue of first-subscription shipments in the month of ``as_of``, per customer."""
        shipments = self.orders.where(F.col("shipment").isNotNull()).select("customer", "order_id", "shipment.*", "revenue")
        shipments = L.with_contract(shipments, self.regulars)
        flag = L.first_subscription_flag_expr(F.col("ship_dt"), F.col("regular_contract_date"), self.cfg)
        return (shipments.where(flag == 1).groupBy("customer")
                .agg(F.sum("revenue").alias("total_in_a_month_first_regular")))


# Measure families. Each returns the aggregates it needs over ranked cells and
# its named output columns. ``k`` is the customer's number of rows in the
# customer table: each of its lines repeats k times, so sums scale by k.

Outputs = list[tuple[str, Column]]


def _frequency(p: OrderMartPlan) -> tuple[list[Column], Outputs]:
    cap = p.cfg.mart.frequency_cap
    aggs = [F.max("order_rank").alias("order_times")]
    return aggs, [
        ("f_rank", F.concat(F.lit("F"), F.least(F.col("order_times"), F.lit(cap)).cast("string"))),
        ("order_times", F.col("order_times")),
    ]


NTH_SHIP = {2: "second_ship_date", 3: "third_ship_date", 4: "forth_ship_date"}


def _milestones(p: OrderMartPlan) -> tuple[list[Column], Outputs]:
    rank, ship = F.col("order_rank"), F.col("ship_date")
    nth = [(NTH_SHIP[n], F.min(F.when(rank == n, ship))) for n in p.cfg.mart.nth_ship_days]
    aggs = [F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
            F.min(ship).alias("first_ship_date"), F.max(ship).alias("last_ship_date")]
    aggs += [c.alias(n) for n, c in nth]
    names = ["first_order_date", "last_order_date", "first_ship_date", *[n for n, _ in nth], "last_ship_date"]
    return aggs, [(n, F.col(n)) for n in names]


MONTH_SUMS = ["total_in_a_month", "total_in_a_month_skincare", "total_in_a_month_make",
              "total_in_a_month_point_make", "total_in_a_month_base_make", "total_in_a_month_regular"]
CELL_SUMS = ["rev", "rev_skincare", "rev_make", "rev_point_make", "rev_base_make", "rev_regular"]


def _month_revenue(p: OrderMartPlan) -> tuple[list[Column], Outputs]:
    in_month = E.in_month_of(F.col("ship_date"), p.as_of_col)
    aggs = [E.sum_if(in_month, F.col(s)).alias(n) for s, n in zip(CELL_SUMS, MONTH_SUMS)]
    outs = [(n, F.col(n) * F.col("k")) for n in MONTH_SUMS]
    outs.append(("total_in_a_month_first_regular", F.col("total_in_a_month_first_regular") * F.col("k")))
    outs.append(("order_count_in_a_month", F.coalesce(F.col("order_count_in_a_month"), F.lit(0)).cast("long")))
    return aggs, outs


def _forward_year(p: OrderMartPlan) -> tuple[list[Column], Outputs]:
    lo, hi = p.cfg.mart.forward_year
    days = F.datediff(F.col("ship_date"), p.as_of_col)
    aggs = [E.sum_if(days.between(lo, hi), F.col("rev")).alias("total_in_a_year")]
    return aggs, [("total_in_a_year", F.col("total_in_a_year") * F.col("k"))]


def _recency(p: OrderMartPlan) -> tuple[list[Column], Outputs]:
    m, ship, as_of = p.cfg.mart, F.col("ship_date"), p.as_of_col
    aggs = [F.datediff(as_of, F.max(F.when(F.col("has_skincare"), ship))).alias("days_from_last_skincare"),
            F.datediff(as_of, F.max(F.when(F.col("has_make"), ship))).alias("days_from_last_make"),
            F.datediff(as_of, F.max(ship)).alias("days_from_last_purchase")]
    return aggs, [
        ("days_from_last_skincare", F.col("days_from_last_skincare")),
        ("days_from_last_make", F.col("days_from_last_make")),
        ("skincare_active", F.coalesce(F.col("days_from_last_skincare") < m.skincare_active_days, F.lit(False))),
        ("make_active", F.coalesce(F.col("days_from_last_make") < m.make_active_days, F.lit(False))),
        ("days_from_last_purchase", F.col("days_from_last_purchase")),
    ]


def _baskets(p: OrderMartPlan) -> tuple[list[Column], Outputs]:
    names = [f"{w}_{dst}" for _, dst in BASKET_ATTRS for w in BASKET_WINDOWS]
    return [], [(n, F.col(n)) for n in names]


def _ltv(p: OrderMartPlan) -> tuple[list[Column], Outputs]:
    h1, h2 = p.cfg.mart.ltv_horizons
    gap = F.datediff(F.col("ship_date"), F.col("ltv_anchor"))
    aggs = [E.sum_if(gap < h1, F.col("rev")).alias("one_year_ltv"),
            E.sum_if(gap < h2, F.col("rev")).alias("two_year_ltv")]
    return aggs, [("one_year_ltv", F.col("one_year_ltv") * F.col("k")),
                  ("two_year_ltv", F.col("two_year_ltv") * F.col("k"))]


def _trial_dates(p: OrderMartPlan) -> tuple[list[Column], Outputs]:
    kits = p.cfg.mart.trial_kits
    aggs = [F.min(F.when(F.col(f"has_{name}"), F.col("ship_date"))).alias(name) for name, _ in kits]
    return aggs, [(name, F.col(name)) for name, _ in kits]


ORDER_COUNTS = ["make_order_times", "make_product_order_time", "skincare_order_times",
                "skincare_product_order_time", "regular_times", "skin_mois_times", "skin_seramu_times",
                "mat_found_times", "ground_night_times"]


def _order_counts(p: OrderMartPlan) -> tuple[list[Column], Outputs]:
    return [], [(n, F.coalesce(F.col(n), F.lit(0)).cast("long")) for n in ORDER_COUNTS]


FAMILIES = {
    "frequency": _frequency, "milestones": _milestones, "month_revenue": _month_revenue,
    "forward_year": _forward_year, "recency": _recency, "baskets": _baskets, "ltv": _ltv,
    "trial_dates": _trial_dates, "order_counts": _order_counts,
}

MART_COLUMNS = (
    ["date", "year", "month", "customer", "f_rank", "order_times", "first_order_date", "last_order_date",
     "first_ship_date", "second_ship_date", "third_ship_date", "forth_ship_date", "last_ship_date"]
    + MONTH_SUMS
    + ["total_in_a_month_first_regular", "order_count_in_a_month", "total_in_a_year",
       "days_from_last_skincare", "days_from_last_make", "skincare_active", "make_active",
       "days_from_last_purchase"]
    + [f"{w}_{a}" for a in ("goods_type", "product_name", "goods") for w in BASKET_WINDOWS]
    + ["one_year_ltv", "two_year_ltv", "first_mtr_date", "first_smtr_date", "first_sbtr_date", "first_svtr_date",
       "make_order_times", "make_product_order_time", "skincare_order_times", "skincare_product_order_time"]
    + [f"{w}_goods_line" for w in BASKET_WINDOWS]
    + ["regular_times", "skin_mois_times", "skin_seramu_times", "mat_found_times", "ground_night_times"]
)


def snapshot_stamp(df: DataFrame, as_of: dt.date) -> DataFrame:
    """Adds the snapshot ``date`` and its ``year`` and ``month`` (as doubles) in front."""
    d = E.as_date(as_of)
    return df.select(d.alias("date"), F.year(d).cast("double").alias("year"),
                     F.month(d).cast("double").alias("month"), "*")


def customer_measures(plan: OrderMartPlan, families: list[str], layout: list[str] | None = None) -> DataFrame:
    """Measures of the chosen families, one row per buyer with a surviving line.

    Only the pieces the families need are joined in: baskets, order-level flags
    for distinct-order counts and the month's first-subscription revenue.
    """
    if {"baskets", "month_revenue"} <= set(families):
        plan.store_shared()
    aggs: list[Column] = []
    outs: dict[str, Column] = {}
    for fam in families:
        a, o = FAMILIES[fam](plan)
        aggs += a
        outs.update(o)
    per = plan.ranked_cells.groupBy("customer").agg(*(aggs or [F.count(F.lit(1)).alias("_cells")]))
    per = per.join(plan.copies.withColumnRenamed("copies", "k"), "customer", "inner")
    if "baskets" in families:
        per = per.join(plan.baskets, "customer", "left")
    if "month_revenue" in families:
        per = per.join(plan.first_regular_revenue, "customer", "left")
    if "month_revenue" in families or "order_counts" in families:
        per = per.join(plan.order_flags, "customer", "left")
    per = snapshot_stamp(per, plan.as_of)
    outs.update({c: F.col(c) for c in ("customer", "date", "year", "month")})
    names = layout or ["customer", *[n for fam in families for n, _ in FAMILIES[fam](plan)[1]]]
    return per.select(*[outs[n].alias(n) for n in names])


def customer_order_mart(order_lines: DataFrame, customers: DataFrame, goods_work: DataFrame,
                        regulars: DataFrame, as_of: dt.date, cfg: Config = DEFAULT) -> DataFrame:
    """The 66-column customer order mart for ``as_of``: one row per buyer with a surviving line."""
    plan = OrderMartPlan(order_lines, customers, goods_work, regulars, as_of, cfg)
    return customer_measures(plan, list(FAMILIES), MART_COLUMNS)
