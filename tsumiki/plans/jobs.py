"""Jobs: each reads the shop exports under ``root`` and returns one result DataFrame.

Every job takes ``(spark, root)``; its parameters (snapshot date, thresholds)
come from keyword arguments with the library defaults. Jobs that store
results keep them under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tsumiki.config import DEFAULT, DEFAULT_AS_OF, Config
from tsumiki.operators import baskets as B
from tsumiki.operators import coupons as C
from tsumiki.operators import customers as CU
from tsumiki.operators import hygiene as H
from tsumiki.operators import lines as L
from tsumiki.operators import orders as O
from tsumiki.operators import subscriptions as SU
from tsumiki.plans import customer_analytics as CA
from tsumiki.plans import loads as LD
from tsumiki.plans import models as MD
from tsumiki.plans import order_mart as M
from tsumiki.plans import refresh as R
from tsumiki.plans.coupon_history import coupon_slot_history
from tsumiki.plans.mart_update import update_order_mart
from tsumiki.plans.restatement import revenue_restatement as restated_revenue
from tsumiki.session import work_folder
from tsumiki.sources import snapshots as SNAP
from tsumiki.sources.tables import read_table, scan_sources
from tsumiki.streaming import feeds as ST


def _mart_plan(spark: SparkSession, root: str, as_of: dt.date, cfg: Config) -> M.OrderMartPlan:
    s = scan_sources(spark, root)
    return M.OrderMartPlan(s.order_lines, s.customers, s.goods_work, s.regulars, as_of, cfg)


# --- order lines -------------------------------------------------------------

def valid_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return L.valid_order_lines(read_table(spark, root, "order_lines"))


def order_lines_as_of(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return L.order_lines_as_of(read_table(spark, root, "order_lines"), as_of)


def net_unit_price(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return L.net_unit_price(read_table(spark, root, "order_lines"), cfg)


def line_revenue(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return L.line_revenue(read_table(spark, root, "order_lines"), cfg)


def goods_type(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return L.goods_type(read_table(spark, root, "goods_work"), cfg)


def known_customer_lines(spark: SparkSession, root: str) -> DataFrame:
    return L.known_customer_lines(read_table(spark, root, "order_lines"), read_table(spark, root, "customers"))


def goods_enriched_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "order_lines").select("id", "order_id", "customer", "goods")
    return L.goods_enriched_lines(lines, read_table(spark, root, "goods_work")).select(
        "id", "order_id", "customer", "goods", *L.GOODS_ATTRS)


def order_day_count(spark: SparkSession, root: str) -> DataFrame:
    return L.order_day_count(read_table(spark, root, "order_lines"))


def subscription_contract_start(spark: SparkSession, root: str) -> DataFrame:
    return L.subscription_contract_start(read_table(spark, root, "regulars"))


def first_subscription_flag(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return L.first_subscription_flag(read_table(spark, root, "order_lines"), read_table(spark, root, "regulars"), cfg)


def order_base_lines(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                     cfg: Config = DEFAULT) -> DataFrame:
    s = scan_sources(spark, root)
    return L.order_base_lines(s.order_lines, s.customers, s.goods_work, s.regulars, as_of, cfg)


# --- customer order mart and its measure families ------------------------------

def customer_order_mart(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                        cfg: Config = DEFAULT) -> DataFrame:
    plan = _mart_plan(spark, root, as_of, cfg)
    return M.customer_measures(plan, list(M.FAMILIES), M.MART_COLUMNS)


def _family(name: str):
    def job(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, cfg: Config = DEFAULT) -> DataFrame:
        return M.customer_measures(_mart_plan(spark, root, as_of, cfg), [name])
    job.__name__ = f"customer_{name}"
    job.__doc__ = f"Per-customer {name.replace('_', ' ')} measures of the order mart for ``as_of``."
    return job


customer_frequency_rank = _family("frequency")
customer_order_milestones = _family("milestones")
customer_month_revenue = _family("month_revenue")
customer_forward_year_revenue = _family("forward_year")
customer_recency = _family("recency")
customer_baskets = _family("baskets")
customer_ltv = _family("ltv")
customer_trial_dates = _family("trial_dates")
customer_order_counts = _family("order_counts")


# --- coupons -------------------------------------------------------------------

def unexpired_coupons(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return C.unexpired_coupons(read_table(spark, root, "coupons"), as_of)


def coupon_class(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return C.coupon_class(read_table(spark, root, "coupons"), cfg)


def coupon_rank(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    return C.coupon_rank(read_table(spark, root, "coupons"), as_of, cfg)


def top_coupons(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    return C.top_coupons(read_table(spark, root, "coupons"), as_of, cfg)


def build_customer_coupon_mart(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                               cfg: Config = DEFAULT) -> DataFrame:
    """The coupon mart as a lazy plan (not stored)."""
    return C.customer_coupon_mart(read_table(spark, root, "customers"), read_table(spark, root, "coupons"), as_of, cfg)


def customer_coupon_mart(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                         cfg: Config = DEFAULT, store: str | None = None) -> DataFrame:
    """Builds the coupon mart for ``as_of``, stores it as that date's snapshot and returns the stored rows."""
    table = store or f"{work_folder(spark, 'marts', root)}/customer_coupon_mart"
    SNAP.write_snapshot(build_customer_coupon_mart(spark, root, as_of, cfg), table, as_of)
    return SNAP.read_snapshot(spark, table, as_of).select(*C.COUPON_MART_COLUMNS)


HISTORY_FIRST = dt.date(2021, 5, 1)
HISTORY_LAST = dt.date(2021, 6, 30)


def coupon_mart_history(spark: SparkSession, root: str, first_day: dt.date = HISTORY_FIRST,
                        last_day: dt.date = HISTORY_LAST, cfg: Config = DEFAULT) -> DataFrame:
    """The coupon in each filled slot of each customer, for every day of the range."""
    return coupon_slot_history(read_table(spark, root, "customers"), read_table(spark, root, "coupons"), first_day, last_day, cfg)


def coupon_usage_by_event(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return C.coupon_usage_by_event(read_table(spark, root, "coupons"), as_of)


def birthday_coupon_gaps(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                         cfg: Config = DEFAULT) -> DataFrame:
    return C.birthday_coupon_gaps(read_table(spark, root, "customers"), read_table(spark, root, "coupons"), as_of, cfg)


def expiring_points(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return CU.expiring_points(read_table(spark, root, "customers"), as_of)


def customer_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    return CU.customer_identity_resolution(read_table(spark, root, "customers"))


# --- orders and sales ------------------------------------------------------------

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_lines")


def order_summary(spark: SparkSession, root: str) -> DataFrame:
    return O.order_summary(_lines(spark, root))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return O.basket_size_distribution(_lines(spark, root))


def basket_value_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return O.basket_value_by_channel(_lines(spark, root))


def promotion_code_revenue(spark: SparkSession, root: str) -> DataFrame:
    return O.promotion_code_revenue(_lines(spark, root))


def daily_orders_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return O.daily_orders_by_channel(_lines(spark, root))


def ship_lead_time(spark: SparkSession, root: str) -> DataFrame:
    return O.ship_lead_time(_lines(spark, root))


def return_cancel_rates(spark: SparkSession, root: str) -> DataFrame:
    return O.return_cancel_rates(_lines(spark, root))


def tax_period_revenue(spark: SparkSession, root: str) -> DataFrame:
    return O.tax_period_revenue(_lines(spark, root))


def top_goods_per_month(spark: SparkSession, root: str) -> DataFrame:
    return O.top_goods_per_month(_lines(spark, root))


def monthly_revenue_by_goods_type(spark: SparkSession, root: str) -> DataFrame:
    return O.monthly_revenue_by_goods_type(_lines(spark, root), read_table(spark, root, "goods_work"))


def product_pair_cooccurrence(spark: SparkSession, root: str, min_orders: int = 3) -> DataFrame:
    return B.product_pair_cooccurrence(_lines(spark, root), min_orders)


def association_rules(spark: SparkSession, root: str, min_orders: int = 3, min_confidence: float = 0.1) -> DataFrame:
    return B.association_rules(_lines(spark, root), min_orders, min_confidence)


def approx_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    return B.approx_distinct_buyers(_lines(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return B.approx_order_value_quantiles(O.order_summary(_lines(spark, root)))


def approx_top_goods(spark: SparkSession, root: str) -> DataFrame:
    return B.approx_top_goods(_lines(spark, root))


def subscription_shipments(spark: SparkSession, root: str) -> DataFrame:
    return SU.subscription_shipments(read_table(spark, root, "regulars"), _lines(spark, root))


def subscription_churn_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    return SU.subscription_churn_by_cohort(subscription_shipments(spark, root))


def subscription_cycle_adherence(spark: SparkSession, root: str) -> DataFrame:
    return SU.subscription_cycle_adherence(read_table(spark, root, "regulars"), _lines(spark, root))


def subscription_shipment_plan(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return SU.subscription_shipment_plan(read_table(spark, root, "regulars"), as_of, days)


def subscription_movements(spark: SparkSession, root: str, last_month: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return SU.subscription_movements(read_table(spark, root, "regulars"), last_month)


def revenue_restatement(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    return restated_revenue(_lines(spark, root), read_table(spark, root, "order_line_changes"), as_of, cfg)


def order_mart_reconciliation(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    return H.order_mart_reconciliation(_lines(spark, root), read_table(spark, root, "customers"),
                                       read_table(spark, root, "goods_work"), as_of, cfg)


def duplicate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return H.duplicate_order_lines(_lines(spark, root))


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return H.orphan_order_lines(_lines(spark, root), read_table(spark, root, "customers"),
                                read_table(spark, root, "goods_work"))


def late_arriving_lines(spark: SparkSession, root: str) -> DataFrame:
    return H.late_arriving_lines(_lines(spark, root))


def source_table_profile(spark: SparkSession, root: str) -> DataFrame:
    s = scan_sources(spark, root)
    return H.source_table_profile({name: getattr(s, name) for name in s.__dataclass_fields__})


# --- customer analyses -------------------------------------------------------------


F_RANK_FROM = dt.date(2020, 6, 15)


def repurchase_interval(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return CA.repurchase_interval(_mart_plan(spark, root, as_of, DEFAULT))


def reactivated_customers(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return CA.reactivated_customers(_mart_plan(spark, root, as_of, DEFAULT))


def cohort_retention(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return CA.cohort_retention(_mart_plan(spark, root, as_of, DEFAULT))


def rfm_segments(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    plan = _mart_plan(spark, root, as_of, DEFAULT)
    return CA.rfm_segments(M.customer_measures(plan, ["frequency", "recency", "ltv"]))


def f_rank_transition(spark: SparkSession, root: str, as_of_1: dt.date = F_RANK_FROM,
                      as_of_2: dt.date = DEFAULT_AS_OF) -> DataFrame:
    first = M.customer_measures(_mart_plan(spark, root, as_of_1, DEFAULT), ["frequency"])
    second = M.customer_measures(_mart_plan(spark, root, as_of_2, DEFAULT), ["frequency"])
    return CA.f_rank_transition(first, second)


def first_purchase_paths(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    plan = _mart_plan(spark, root, as_of, DEFAULT)
    return CA.first_purchase_paths(M.customer_measures(plan, ["baskets"]))


def dormant_customer_targets(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    plan = _mart_plan(spark, root, as_of, DEFAULT)
    return CA.dormant_customer_targets(M.customer_measures(plan, ["recency", "order_counts"]),
                                       read_table(spark, root, "customers"))


def coupon_reminder_targets(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    mart = M.customer_measures(_mart_plan(spark, root, as_of, DEFAULT), ["frequency", "recency"])
    return CA.coupon_reminder_targets(mart, read_table(spark, root, "customers"), read_table(spark, root, "coupons"), as_of, days)


def repeat_trial_buyers(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    return CA.repeat_trial_buyers(_lines(spark, root), read_table(spark, root, "goods_work"), customer_identity_resolution(spark, root), cfg)


def trial_to_subscription_conversion(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return CA.trial_to_subscription_conversion(_mart_plan(spark, root, as_of, DEFAULT))


def top_customers_per_line(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return CA.top_customers_per_line(_mart_plan(spark, root, as_of, DEFAULT))


# --- loads, merges and scheduled builds ----------------------------------------------

BACKFILL_FIRST = dt.date(2021, 1, 1)
BACKFILL_LAST = dt.date(2021, 6, 1)


def _tables(spark: SparkSession, root: str) -> str:
    return work_folder(spark, "tables", root)


def order_lines_load(spark: SparkSession, root: str) -> DataFrame:
    target = _tables(spark, root)
    LD.load_keyed_table(spark, root, "order_lines", "id", target)
    return spark.read.parquet(f"{target}/order_lines")


def customers_load(spark: SparkSession, root: str) -> DataFrame:
    target = _tables(spark, root)
    LD.load_keyed_table(spark, root, "customers", "customer", target)
    return spark.read.parquet(f"{target}/customers")


def coupons_load(spark: SparkSession, root: str) -> DataFrame:
    target = _tables(spark, root)
    LD.load_keyed_table(spark, root, "coupons", "coupon", target)
    return spark.read.parquet(f"{target}/coupons")


def goods_catalog_load(spark: SparkSession, root: str) -> DataFrame:
    return LD.goods_catalog_load(spark, root, _tables(spark, root))


def order_line_changes_merge(spark: SparkSession, root: str) -> DataFrame:
    return LD.order_line_changes_merge(spark, root, _tables(spark, root))


def daily_mart_refresh(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                       cfg: Config = DEFAULT) -> DataFrame:
    return R.daily_mart_refresh(spark, scan_sources(spark, root), as_of, work_folder(spark, "marts", root), cfg)


def order_mart_incremental_update(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                                  cfg: Config = DEFAULT) -> DataFrame:
    """Applies the change feed to a stored order mart of its own; returns the buyers whose lines changed."""
    return update_order_mart(spark, scan_sources(spark, root), as_of, work_folder(spark, "updated_marts", root), cfg)


def monthly_mart_backfill(spark: SparkSession, root: str, first_month: dt.date = BACKFILL_FIRST,
                          last_month: dt.date = BACKFILL_LAST, cfg: Config = DEFAULT) -> DataFrame:
    return R.monthly_mart_backfill(spark, scan_sources(spark, root), first_month, last_month,
                                   work_folder(spark, "marts", root), cfg)


# --- streams ---------------------------------------------------------------------------

def _streams(spark: SparkSession, root: str) -> str:
    return work_folder(spark, "streams", root)


def order_line_changes_stream(spark: SparkSession, root: str) -> DataFrame:
    return ST.order_line_changes_stream(spark, root, _streams(spark, root))


def daily_shipped_revenue_stream(spark: SparkSession, root: str) -> DataFrame:
    return ST.daily_shipped_revenue_stream(spark, root, _streams(spark, root))


def customer_recency_stream(spark: SparkSession, root: str) -> DataFrame:
    return ST.customer_recency_stream(spark, root, _streams(spark, root))


def coupon_issue_stream(spark: SparkSession, root: str) -> DataFrame:
    return ST.coupon_issue_stream(spark, root, _streams(spark, root))


# --- models ----------------------------------------------------------------------------

CHURN_AS_OF = dt.date(2021, 3, 31)
COUPON_CUTOFF = dt.date(2020, 12, 31)
LTV_FORECAST_AS_OF = dt.date(2020, 9, 30)


def churn_model(spark: SparkSession, root: str, as_of: dt.date = CHURN_AS_OF) -> DataFrame:
    return MD.churn_model(scan_sources(spark, root), as_of)


def coupon_redemption_model(spark: SparkSession, root: str, cutoff: dt.date = COUPON_CUTOFF) -> DataFrame:
    return MD.coupon_redemption_model(scan_sources(spark, root), cutoff)


def trial_conversion_model(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return MD.trial_conversion_model(scan_sources(spark, root), as_of)


def ltv_forecast(spark: SparkSession, root: str, as_of: dt.date = LTV_FORECAST_AS_OF) -> DataFrame:
    return MD.ltv_forecast(scan_sources(spark, root), as_of)


def customer_clusters(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return MD.customer_clusters(scan_sources(spark, root), as_of)


def goods_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return MD.goods_recommendations(_lines(spark, root), read_table(spark, root, "goods_work"))


def current_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """The order lines with the change feed applied, as a lazy plan (not stored)."""
    return LD.latest_line_state(read_table(spark, root, "order_lines"), read_table(spark, root, "order_line_changes"))
