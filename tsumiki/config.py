"""Business vocabulary and defaults of the marts.

The labels are the shop's own Japanese product labels; matching on them is
exact (case, spaces and full-width spaces count). Keep them here so operators
stay free of literals and callers can swap a rule set.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

# Default snapshot date used by the registered jobs: inside the order history,
# so that later orders, later shipments and cancellations after it all exist.
DEFAULT_AS_OF = dt.date(2021, 6, 15)


@dataclass(frozen=True)
class TaxSchedule:
    """Consumption-tax periods by order date, newest first.

    Prices are tax-inclusive. From each start date on, the net unit price is
    price / rate rounded to a whole yen (halves away from zero); before the
    oldest start date, prices pass through unchanged.
    """

    # (first order date of the period, tax divisor, period name)
    periods: tuple[tuple[dt.date, Decimal, str], ...] = (
        (dt.date(2019, 10, 1), Decimal("1.1"), "rate_10"),
        (dt.date(2019, 1, 21), Decimal("1.08"), "rate_8"),
    )
    untaxed_name: str = "untaxed"


@dataclass(frozen=True)
class GoodsRules:
    """Rules that classify a SKU into the mart's goods_type."""

    trial_marker: str = "トライアル"  # trial
    subscription_flag: str = "1"
    subscription_suffix: str = "定期"  # subscription
    sample: str = "サンプル"  # sample
    # foundation, primer and concealer, finishing powder
    base_make_categories: tuple[str, ...] = ("ファンデーション", "下地・コンシーラー", "仕上げ")
    base_make_label: str = "ベースメイク本品"  # full-size base makeup
    # eye makeup, cheek, tools, lip
    point_make_categories: tuple[str, ...] = ("アイメイク", "チーク", "ツール", "リップ")
    point_make_label: str = "ポイントメイク本品"  # full-size point makeup


@dataclass(frozen=True)
class MartRules:
    """Segments, thresholds and tracked products of the customer order mart."""

    # goods_type fragments that put a line in the monthly skincare segment:
    # skincare, subscription, moisture, vitalizing, balancing
    skincare_segment: tuple[str, ...] = ("スキンケア", "定期", "モイスチャー", "バイタライジング", "バランシング")
    make_segment: str = "メイク"  # makeup
    point_make_segment: str = "ポイントメイク"  # point makeup
    base_make_segment: str = "ベースメイク"  # base makeup
    regular_segment: str = "定期"  # subscription
    # product_kbn fragments for recency and order counts
    skincare_kbn: str = "スキンケア"  # skincare
    make_kbn: str = "メイク"  # makeup
    make_product_kbn: str = "メイク本品"  # full-size makeup
    skincare_product_kbn: str = "スキンケア本品"  # full-size skincare
    skincare_active_days: int = 121
    make_active_days: int = 181
    frequency_cap: int = 4
    nth_ship_days: tuple[int, ...] = (2, 3, 4)
    basket_days: tuple[int, ...] = (1, 2, 3)
    recent_basket_days: int = 366
    ltv_horizons: tuple[int, ...] = (366, 731)
    forward_year: tuple[int, int] = (0, 365)
    first_subscription_max_days: int = 20
    # trial kits: makeup, moisture, balancing, vitalizing
    trial_kits: tuple[tuple[str, str], ...] = (
        ("first_mtr_date", "メイクトライアル"),
        ("first_smtr_date", "モイスチャートライアル"),
        ("first_sbtr_date", "バランシングトライアル"),
        ("first_svtr_date", "バイタライジングトライアル"),
    )
    moisture_line: str = "モイスチャーライン"  # moisture range
    lotion: str = "ローション"  # lotion
    serum: str = "セラム"  # serum
    matte_foundation: str = "マットスムースミネラルファンデーション"  # matte smooth mineral foundation
    night_foundation: str = "ナイトミネラルファンデーション"  # night mineral foundation


@dataclass(frozen=True)
class CouponRules:
    """Coupon classes of the customer coupon mart."""

    birthday_prefix: str = "HBD"  # campaign codes of birthday coupons
    other_slots: int = 2


@dataclass(frozen=True)
class Config:
    tax: TaxSchedule = field(default_factory=TaxSchedule)
    goods: GoodsRules = field(default_factory=GoodsRules)
    mart: MartRules = field(default_factory=MartRules)
    coupons: CouponRules = field(default_factory=CouponRules)
    # guest account shared by anonymous buyers; it holds a large share of lines
    guest_customer: str = "9000000000"
    subscription_cancel_event: str = "解約"  # subscription cancelled
    subscription_pause_event: str = "休止"  # subscription paused
    subscription_skip_event: str = "スキップ"  # one shipment skipped


DEFAULT = Config()
