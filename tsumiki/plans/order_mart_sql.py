"""Reference SQL (DuckDB dialect) for the order-line operators and the order mart.

These statements restate what each job returns in plain SQL over the raw
tables, registered as views under their own names. They are written the
direct way (join every line, window over lines, one big GROUP BY) and serve
as the independent answer the Spark plans are tested against. ``{as_of}`` is
an ISO date.

DuckDB divides decimals in floating point, so the tax rule is restated in
integer arithmetic on ten-thousandths of a yen (exact, halves away from zero).
"""

from __future__ import annotations


def _net_price(price: str, order_date: str) -> str:
    p = f"CAST({price} * 10000 AS BIGINT)"

    def rounded(divisor: int) -> str:
        return f"CAST(sign({p}) * ((2 * abs({p}) + {divisor}) // {2 * divisor}) AS DECIMAL(18,4))"

    return (f"CASE WHEN {order_date} >= DATE '2019-10-01' THEN {rounded(11000)} "
            f"WHEN {order_date} >= DATE '2019-01-21' THEN {rounded(10800)} "
            f"ELSE CAST({price} AS DECIMAL(18,4)) END")


GOODS_TYPE_SQL = """
CASE WHEN contains(category_medium, 'トライアル') THEN category_medium
     WHEN regular_flg = '1' THEN product_kbn || '定期'
     WHEN product_kbn = 'サンプル' THEN 'サンプル'
     WHEN category_medium IN ('ファンデーション', '下地・コンシーラー', '仕上げ') THEN 'ベースメイク本品'
     WHEN category_medium IN ('アイメイク', 'チーク', 'ツール', 'リップ') THEN 'ポイントメイク本品'
     ELSE product_kbn END"""

VALID_ORDER_LINES_SQL = "SELECT * FROM order_lines WHERE cancel_dt IS NULL AND return_dt IS NULL"

ORDER_LINES_AS_OF_SQL = "SELECT * FROM order_lines WHERE CAST(order_dt AS DATE) <= DATE '{as_of}'"

NET_UNIT_PRICE_SQL = f"""
SELECT id, CAST(order_dt AS DATE) AS order_date, price,
       {_net_price('price', 'CAST(order_dt AS DATE)')} AS net_price
FROM order_lines"""

LINE_REVENUE_SQL = f"""
SELECT id, net_price, qty, CAST(net_price AS DOUBLE) * qty AS revenue
FROM (SELECT id, qty, {_net_price('price', 'CAST(order_dt AS DATE)')} AS net_price FROM order_lines)"""

GOODS_TYPE_OF_SKU_SQL = f"""
SELECT goods, category_medium, product_kbn, regular_flg, {GOODS_TYPE_SQL} AS goods_type FROM goods_work"""

KNOWN_CUSTOMER_LINES_SQL = "SELECT o.* FROM order_lines o JOIN customers c ON c.customer = o.customer"

GOODS_ENRICHED_LINES_SQL = """
SELECT o.id, o.order_id, o.customer, o.goods, g.category_large, g.category_medium, g.category_detail,
       g.category_line, g.product_kbn, g.regular_flg, g.product_name
FROM order_lines o JOIN goods_work g ON g.goods = o.goods"""

ORDER_DAY_COUNT_SQL = """
SELECT customer, CAST(count(DISTINCT CAST(order_dt AS DATE)) AS BIGINT) AS max_order_rank
FROM order_lines WHERE cancel_dt IS NULL AND return_dt IS NULL GROUP BY customer"""

SUBSCRIPTION_CONTRACT_START_SQL = """
SELECT regular_sales, min(create_dt) AS regular_contract_date FROM regulars GROUP BY regular_sales"""

_ELAPSED_DAYS = "trunc((epoch_us({end}) - epoch_us({start})) / 86400000000.0)"

FIRST_SUBSCRIPTION_FLAG_SQL = f"""
SELECT o.id, o.regular_sales, o.ship_dt, r.regular_contract_date,
       CAST(CASE WHEN {_ELAPSED_DAYS.format(end='o.ship_dt', start='r.regular_contract_date')} <= 20
                 THEN 1 END AS INTEGER) AS first_regular_flg
FROM order_lines o
LEFT JOIN ({SUBSCRIPTION_CONTRACT_START_SQL}) r ON r.regular_sales = o.regular_sales"""

# The enriched surviving lines, as a CTE list other statements build on.
BASE_CTES = f"""
valid AS ({VALID_ORDER_LINES_SQL}),
priced AS (
  SELECT v.*, CAST(v.order_dt AS DATE) AS order_date, CAST(v.ship_dt AS DATE) AS ship_date,
         {_net_price('v.price', 'CAST(v.order_dt AS DATE)')} AS net_price
  FROM valid v),
goods_typed AS (SELECT *, {GOODS_TYPE_SQL} AS goods_type FROM goods_work),
base AS (
  SELECT p.id, p.order_id, p.customer, p.goods, p.order_date, p.ship_date, p.qty, p.net_price,
         CAST(p.net_price AS DOUBLE) * p.qty AS revenue, p.regular, g.goods_type, g.product_kbn,
         g.category_line, g.product_name,
         CAST(dense_rank() OVER (PARTITION BY p.customer ORDER BY p.order_date) AS BIGINT) AS order_rank,
         t.max_order_rank,
         min(p.ship_date) OVER (PARTITION BY p.customer ORDER BY p.order_date) AS ltv_anchor,
         CAST(CASE WHEN {_ELAPSED_DAYS.format(end='p.ship_dt', start='r.regular_contract_date')} <= 20
                   THEN 1 END AS INTEGER) AS first_regular_flg
  FROM priced p
  JOIN customers c ON c.customer = p.customer
  JOIN goods_typed g ON g.goods = p.goods
  JOIN ({ORDER_DAY_COUNT_SQL}) t ON t.customer = p.customer
  LEFT JOIN ({SUBSCRIPTION_CONTRACT_START_SQL}) r ON r.regular_sales = p.regular_sales
  WHERE p.order_date <= DATE '{{as_of}}')"""

ORDER_BASE_LINES_SQL = f"WITH {BASE_CTES} SELECT * FROM base"

_IN_MONTH = "date_trunc('month', ship_date) = date_trunc('month', DATE '{as_of}')"
_DAYS_BACK = "CAST(datediff('day', {d}, DATE '{{as_of}}') AS INTEGER)"


def _list(cond: str, col: str) -> str:
    return f"string_agg(DISTINCT CASE WHEN {cond} THEN {col} END, ',' ORDER BY CASE WHEN {cond} THEN {col} END)"


def _basket_columns() -> list[str]:
    conds = [("first", "order_rank = 1"), ("second", "order_rank = 2"), ("third", "order_rank = 3"),
             ("one_year", "datediff('day', order_date, DATE '{as_of}') < 366"),
             ("latest", "order_rank = max_order_rank"), ("all", "TRUE")]
    cols = []
    for attr, name in (("goods_type", "goods_type"), ("product_name", "product_name"), ("goods", "goods"),
                       ("category_line", "goods_line")):
        for w, cond in conds:
            cols.append(f"{_list(cond, attr)} AS {w}_{name}")
    return cols


FREQUENCY_COLUMNS = """
'F' || CAST(least(max(order_rank), 4) AS VARCHAR) AS f_rank, max(order_rank) AS order_times"""

MILESTONE_COLUMNS = """
min(order_date) AS first_order_date, max(order_date) AS last_order_date, min(ship_date) AS first_ship_date,
min(CASE WHEN order_rank = 2 THEN ship_date END) AS second_ship_date,
min(CASE WHEN order_rank = 3 THEN ship_date END) AS third_ship_date,
min(CASE WHEN order_rank = 4 THEN ship_date END) AS forth_ship_date,
max(ship_date) AS last_ship_date"""

MONTH_COLUMNS = f"""
sum(CASE WHEN {_IN_MONTH} THEN revenue END) AS total_in_a_month,
sum(CASE WHEN {_IN_MONTH} AND (contains(goods_type, 'スキンケア') OR contains(goods_type, '定期')
    OR contains(goods_type, 'モイスチャー') OR contains(goods_type, 'バイタライジング')
    OR contains(goods_type, 'バランシング')) THEN revenue END) AS total_in_a_month_skincare,
sum(CASE WHEN {_IN_MONTH} AND contains(goods_type, 'メイク') THEN revenue END) AS total_in_a_month_make,
sum(CASE WHEN {_IN_MONTH} AND contains(goods_type, 'ポイントメイク') THEN revenue END) AS total_in_a_month_point_make,
sum(CASE WHEN {_IN_MONTH} AND contains(goods_type, 'ベースメイク') THEN revenue END) AS total_in_a_month_base_make,
sum(CASE WHEN {_IN_MONTH} AND contains(goods_type, '定期') THEN revenue END) AS total_in_a_month_regular,
sum(CASE WHEN {_IN_MONTH} AND contains(goods_type, '定期') AND first_regular_flg = 1 THEN revenue END)
    AS total_in_a_month_first_regular,
CAST(count(DISTINCT CASE WHEN {_IN_MONTH} THEN order_id END) AS BIGINT) AS order_count_in_a_month"""

FORWARD_YEAR_COLUMNS = """
sum(CASE WHEN datediff('day', DATE '{as_of}', ship_date) BETWEEN 0 AND 365 THEN revenue END) AS total_in_a_year"""

_LAST_SKIN = "max(CASE WHEN contains(product_kbn, 'スキンケア') THEN ship_date END)"
_LAST_MAKE = "max(CASE WHEN contains(product_kbn, 'メイク') THEN ship_date END)"

RECENCY_COLUMNS = f"""
{_DAYS_BACK.format(d=_LAST_SKIN)} AS days_from_last_skincare,
{_DAYS_BACK.format(d=_LAST_MAKE)} AS days_from_last_make,
coalesce({_DAYS_BACK.format(d=_LAST_SKIN)} < 121, FALSE) AS skincare_active,
coalesce({_DAYS_BACK.format(d=_LAST_MAKE)} < 181, FALSE) AS make_active,
{_DAYS_BACK.format(d='max(ship_date)')} AS days_from_last_purchase"""

LTV_COLUMNS = """
sum(CASE WHEN datediff('day', ltv_anchor, ship_date) < 366 THEN revenue END) AS one_year_ltv,
sum(CASE WHEN datediff('day', ltv_anchor, ship_date) < 731 THEN revenue END) AS two_year_ltv"""

TRIAL_COLUMNS = """
min(CASE WHEN goods_type = 'メイクトライアル' THEN ship_date END) AS first_mtr_date,
min(CASE WHEN goods_type = 'モイスチャートライアル' THEN ship_date END) AS first_smtr_date,
min(CASE WHEN goods_type = 'バランシングトライアル' THEN ship_date END) AS first_sbtr_date,
min(CASE WHEN goods_type = 'バイタライジングトライアル' THEN ship_date END) AS first_svtr_date"""


def _orders(cond: str, name: str) -> str:
    return f"CAST(count(DISTINCT CASE WHEN {cond} THEN order_id END) AS BIGINT) AS {name}"


ORDER_COUNT_COLUMNS = ",\n".join([
    _orders("contains(product_kbn, 'メイク')", "make_order_times"),
    _orders("product_kbn = 'メイク本品'", "make_product_order_time"),
    _orders("contains(product_kbn, 'スキンケア')", "skincare_order_times"),
    _orders("product_kbn = 'スキンケア本品'", "skincare_product_order_time"),
    _orders("CAST(regular AS DOUBLE) > 0", "regular_times"),
    _orders("category_line = 'モイスチャーライン' AND contains(product_name, 'ローション')", "skin_mois_times"),
    _orders("category_line = 'モイスチャーライン' AND contains(product_name, 'セラム')", "skin_seramu_times"),
    _orders("product_name = 'マットスムースミネラルファンデーション'", "mat_found_times"),
    _orders("product_name = 'ナイトミネラルファンデーション'", "ground_night_times"),
])

BASKET_COLUMNS = ",\n".join(_basket_columns())


def _per_customer(columns: str) -> str:
    return f"WITH {BASE_CTES}\nSELECT customer, {columns}\nFROM base GROUP BY customer"


CUSTOMER_FREQUENCY_RANK_SQL = _per_customer(FREQUENCY_COLUMNS)
CUSTOMER_ORDER_MILESTONES_SQL = _per_customer(MILESTONE_COLUMNS)
CUSTOMER_MONTH_REVENUE_SQL = _per_customer(MONTH_COLUMNS)
CUSTOMER_FORWARD_YEAR_REVENUE_SQL = _per_customer(FORWARD_YEAR_COLUMNS)
CUSTOMER_RECENCY_SQL = _per_customer(RECENCY_COLUMNS)
CUSTOMER_BASKETS_SQL = _per_customer(BASKET_COLUMNS)
CUSTOMER_LTV_SQL = _per_customer(LTV_COLUMNS)
CUSTOMER_TRIAL_DATES_SQL = _per_customer(TRIAL_COLUMNS)
CUSTOMER_ORDER_COUNTS_SQL = _per_customer(ORDER_COUNT_COLUMNS)

_B = _basket_columns()


def _baskets_for(attr: str) -> str:
    return ",\n".join(c for c in _B if c.endswith(f"_{attr}"))


def customer_order_mart_sql() -> str:
    """The full 66-column mart, columns in their published order."""
    oc = ORDER_COUNT_COLUMNS.split(",\n")
    return f"""
WITH {BASE_CTES}
SELECT DATE '{{as_of}}' AS date, CAST(year(DATE '{{as_of}}') AS DOUBLE) AS year,
       CAST(month(DATE '{{as_of}}') AS DOUBLE) AS month, customer,
{FREQUENCY_COLUMNS},
{MILESTONE_COLUMNS},
{MONTH_COLUMNS},
{FORWARD_YEAR_COLUMNS},
{RECENCY_COLUMNS},
{_baskets_for('goods_type')},
{_baskets_for('product_name')},
{_baskets_for('goods')},
{LTV_COLUMNS},
{TRIAL_COLUMNS},
{','.join(oc[:4])},
{_baskets_for('goods_line')},
{','.join(oc[4:])}
FROM base GROUP BY customer"""


CUSTOMER_ORDER_MART_SQL = customer_order_mart_sql()
