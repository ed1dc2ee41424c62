"""Reference SQL (DuckDB dialect) for the loads, the change merge, the streams and the scheduled builds."""

from tsumiki.plans.order_mart_sql import _net_price, customer_order_mart_sql

ORDER_LINES_LOAD_SQL = "SELECT DISTINCT * FROM order_lines WHERE id IS NOT NULL"
CUSTOMERS_LOAD_SQL = "SELECT DISTINCT * FROM customers WHERE customer IS NOT NULL"
COUPONS_LOAD_SQL = "SELECT DISTINCT * FROM coupons WHERE coupon IS NOT NULL"

GOODS_CATALOG_LOAD_SQL = """
SELECT goods, category_detail, CAST(count(*) OVER (PARTITION BY goods) AS BIGINT) AS copies
FROM goods_work QUALIFY copies > 1"""

CURRENT_ORDER_LINES_SQL = """
WITH base AS (SELECT DISTINCT id, order_id, customer, goods, status, ship_dt, cancel_dt, return_dt, updated_at
              FROM order_lines WHERE id IS NOT NULL),
cand AS (SELECT id, updated_at AS t, 1 AS own, status, ship_dt, cancel_dt, return_dt FROM base
         UNION ALL
         SELECT id, changed_at, 0, status, ship_dt, cancel_dt, return_dt FROM order_line_changes
         WHERE id IN (SELECT id FROM base)),
best AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY id ORDER BY t DESC, own DESC) = 1)
SELECT b.id, b.order_id, b.customer, b.goods, best.status, best.ship_dt, best.cancel_dt, best.return_dt,
       best.t AS updated_at
FROM base b JOIN best ON best.id = b.id"""

DAILY_SHIPPED_REVENUE_SQL = f"""
SELECT CAST(ship_dt AS DATE) AS ship_date,
       sum(CAST({_net_price('price', 'CAST(order_dt AS DATE)')} AS DOUBLE) * qty) AS revenue,
       CAST(count(*) AS BIGINT) AS lines
FROM order_lines WHERE ship_dt IS NOT NULL AND cancel_dt IS NULL AND return_dt IS NULL GROUP BY 1"""

CUSTOMER_RECENCY_STREAM_SQL = """
SELECT customer, max(ship_dt) AS last_ship_dt, CAST(count(DISTINCT id) AS BIGINT) AS lines
FROM order_lines WHERE customer IS NOT NULL AND id IS NOT NULL AND cancel_dt IS NULL AND return_dt IS NULL
GROUP BY customer"""

COUPON_ISSUE_STREAM_SQL = """
SELECT coupon_event, CAST(issued_at AS DATE) AS issue_date, CAST(count(*) AS BIGINT) AS issued,
       CAST(count(*) FILTER (WHERE used) AS BIGINT) AS used
FROM (SELECT DISTINCT * FROM coupons WHERE coupon IS NOT NULL) GROUP BY ALL"""

DAILY_MART_REFRESH_SQL = f"""
SELECT 'customer_order_mart' AS mart, DATE '{{as_of}}' AS as_of, CAST(count(*) AS BIGINT) AS row_count
FROM ({customer_order_mart_sql()})
UNION ALL
SELECT 'customer_coupon_mart', DATE '{{as_of}}', CAST(count(*) AS BIGINT) FROM customers"""


def monthly_mart_backfill_sql(month_ends: list[str]) -> str:
    parts = [f"""SELECT DATE '{d}' AS as_of, customer, f_rank, order_times, last_ship_date, days_from_last_purchase,
       skincare_active, make_active, one_year_ltv, two_year_ltv FROM ({customer_order_mart_sql().format(as_of=d)})"""
             for d in month_ends]
    return "\nUNION ALL\n".join(parts)
