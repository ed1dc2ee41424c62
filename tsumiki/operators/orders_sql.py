"""Reference SQL (DuckDB dialect) for the order and sales analyses."""

from tsumiki.plans.order_mart_sql import GOODS_TYPE_SQL, _net_price

_DISTINCT = "SELECT DISTINCT * FROM order_lines WHERE id IS NOT NULL"
_PRICED = f"""
SELECT *, CAST(order_dt AS DATE) AS order_date,
       CAST({_net_price('price', 'CAST(order_dt AS DATE)')} AS DOUBLE) * qty AS revenue
FROM ({_DISTINCT})"""
_VALID = f"SELECT * FROM ({_PRICED}) WHERE cancel_dt IS NULL AND return_dt IS NULL"

ORDER_SUMMARY_SQL = f"""
SELECT order_id, min(customer) AS customer, CAST(min(order_dt) AS DATE) AS order_date,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE cancel_dt IS NULL AND return_dt IS NULL) AS BIGINT) AS valid_lines,
       sum(qty) FILTER (WHERE cancel_dt IS NULL AND return_dt IS NULL) AS qty,
       sum(revenue) FILTER (WHERE cancel_dt IS NULL AND return_dt IS NULL) AS net_revenue,
       max(CAST(ship_dt AS DATE)) FILTER (WHERE cancel_dt IS NULL AND return_dt IS NULL) AS last_ship_date,
       bool_or(cancel_dt IS NOT NULL) AS cancelled
FROM ({_PRICED}) WHERE order_id IS NOT NULL GROUP BY order_id"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
SELECT size, CAST(count(*) AS BIGINT) AS orders FROM (
  SELECT order_id, CAST(count(*) AS BIGINT) AS size FROM ({_VALID}) WHERE order_id IS NOT NULL GROUP BY order_id)
GROUP BY size"""

PROMOTION_CODE_REVENUE_SQL = f"""
SELECT promotion_code, CAST(year(order_dt) AS INTEGER) AS order_year,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(DISTINCT customer) AS BIGINT) AS buyers,
       sum(revenue) AS revenue
FROM ({_VALID}) WHERE promotion_code IS NOT NULL GROUP BY ALL"""

DAILY_ORDERS_BY_CHANNEL_SQL = f"""
SELECT order_date, site, devicetype, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS lines, sum(revenue) AS revenue
FROM ({_VALID}) GROUP BY ALL"""

SHIP_LEAD_TIME_SQL = f"""
SELECT date_trunc('month', CAST(order_dt AS DATE))::DATE AS order_month, site,
       CAST(count(*) AS BIGINT) AS shipped_lines,
       CAST(min(datediff('day', CAST(order_dt AS DATE), CAST(ship_dt AS DATE))) AS INTEGER) AS min_lead,
       CAST(max(datediff('day', CAST(order_dt AS DATE), CAST(ship_dt AS DATE))) AS INTEGER) AS max_lead,
       avg(datediff('day', CAST(order_dt AS DATE), CAST(ship_dt AS DATE))) AS mean_lead
FROM ({_VALID}) WHERE ship_dt IS NOT NULL GROUP BY ALL"""

RETURN_CANCEL_RATES_SQL = f"""
SELECT goods, CAST(year(order_dt) AS INTEGER) AS order_year, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(cancel_dt) AS BIGINT) AS cancelled, CAST(count(return_dt) AS BIGINT) AS returned,
       count(cancel_dt) / count(*) AS cancel_rate, count(return_dt) / count(*) AS return_rate
FROM ({_DISTINCT}) WHERE goods IS NOT NULL GROUP BY ALL"""

TAX_PERIOD_REVENUE_SQL = f"""
SELECT CASE WHEN order_date >= DATE '2019-10-01' THEN 'rate_10'
            WHEN order_date >= DATE '2019-01-21' THEN 'rate_8' ELSE 'untaxed' END AS tax_period,
       CAST(count(*) AS BIGINT) AS lines, sum(CAST(price AS DOUBLE) * qty) AS gross, sum(revenue) AS net
FROM ({_VALID}) GROUP BY ALL"""

TOP_GOODS_PER_MONTH_SQL = f"""
SELECT ship_month, rank, goods, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ship_month ORDER BY revenue DESC, goods) AS INTEGER) AS rank
  FROM (SELECT date_trunc('month', CAST(ship_dt AS DATE))::DATE AS ship_month, goods,
               coalesce(sum(revenue), 0.0) AS revenue
        FROM ({_VALID}) WHERE ship_dt IS NOT NULL AND goods IS NOT NULL GROUP BY ALL))
WHERE rank <= 10"""

MONTHLY_REVENUE_BY_GOODS_TYPE_SQL = f"""
SELECT date_trunc('month', CAST(v.ship_dt AS DATE))::DATE AS ship_month, g.goods_type,
       sum(v.revenue) AS revenue, CAST(count(DISTINCT v.order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT v.customer) AS BIGINT) AS buyers
FROM ({_VALID}) v JOIN (SELECT goods, {GOODS_TYPE_SQL} AS goods_type FROM goods_work) g ON g.goods = v.goods
WHERE v.ship_dt IS NOT NULL GROUP BY ALL"""

BASKET_VALUE_BY_CHANNEL_SQL = f"""
WITH orders AS (
  SELECT date_trunc('month', CAST(min(order_dt) AS DATE))::DATE AS order_month, min(site) AS site,
         sum(revenue) FILTER (WHERE cancel_dt IS NULL AND return_dt IS NULL) AS value
  FROM ({_PRICED}) WHERE order_id IS NOT NULL GROUP BY order_id),
lists AS (SELECT order_month, site, list_sort(list(value)) AS v FROM orders WHERE value IS NOT NULL GROUP BY ALL)
SELECT order_month, site, CAST(len(v) AS BIGINT) AS orders, list_sum(v) AS total_value, list_avg(v) AS mean_value,
       v[1] AS min_value, v[(25 * len(v) + 99) // 100] AS p25, v[(50 * len(v) + 99) // 100] AS p50,
       v[(75 * len(v) + 99) // 100] AS p75, v[(90 * len(v) + 99) // 100] AS p90, v[len(v)] AS max_value
FROM lists"""

ORDER_MART_RECONCILIATION_SQL = f"""
WITH matched AS (
  SELECT *, (SELECT count(*) FROM customers c WHERE c.customer = o.customer) AS buyers,
         (SELECT count(*) FROM goods_work g WHERE g.goods = o.goods) AS skus
  FROM order_lines o),
lines AS (
  SELECT id, date_trunc('month', CAST(order_dt AS DATE))::DATE AS order_month, buyers * skus AS repeats,
         CAST({_net_price('price', 'CAST(order_dt AS DATE)')} AS DOUBLE) * qty AS revenue,
         CASE WHEN cancel_dt IS NOT NULL THEN 'cancelled' WHEN return_dt IS NOT NULL THEN 'returned'
              WHEN CAST(order_dt AS DATE) > DATE '{{as_of}}' THEN 'future' WHEN buyers = 0 THEN 'unknown_customer'
              WHEN skus = 0 THEN 'unknown_goods' ELSE 'counted' END AS outcome
  FROM matched)
SELECT order_month, outcome, CAST(sum(n) AS BIGINT) AS export_rows, CAST(count(*) AS BIGINT) AS lines, sum(revenue) AS revenue,
       CAST(sum(CASE WHEN outcome = 'counted' THEN n * repeats ELSE 0 END) AS BIGINT) AS mart_rows,
       sum(CASE WHEN outcome = 'counted' THEN revenue * n * repeats END) AS mart_revenue
FROM (SELECT *, count(*) AS n FROM lines GROUP BY ALL) GROUP BY order_month, outcome"""
