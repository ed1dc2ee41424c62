"""Reference SQL (DuckDB dialect) for the coupon jobs; ``{as_of}`` is an ISO date.

Ties on expiry are broken by coupon id, as the Spark operators do.
"""

UNEXPIRED_COUPONS_SQL = "SELECT * FROM coupons WHERE expires_dt >= DATE '{as_of}'"

COUPON_CLASS_SQL = "SELECT coupon, coupon_event, starts_with(coupon_event, 'HBD') AS is_birthday FROM coupons"

_ELIGIBLE = """
SELECT *, starts_with(coupon_event, 'HBD') AS is_birthday FROM coupons
WHERE expires_dt >= DATE '{as_of}' AND coupon_event IS NOT NULL"""

_RANKED = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY customer, is_birthday ORDER BY expires_dt, coupon) AS BIGINT)
          AS row_no
FROM ({_ELIGIBLE})"""

COUPON_RANK_SQL = f"SELECT coupon, customer, coupon_event, expires_dt, is_birthday, row_no FROM ({_RANKED})"

TOP_COUPONS_SQL = f"""
SELECT customer, is_birthday, row_no, coupon, coupon_event_name, s_dt, expires_dt, used
FROM ({_RANKED}) WHERE row_no <= CASE WHEN is_birthday THEN 1 ELSE 2 END"""

_DISTINCT_COUPONS = "SELECT DISTINCT * FROM coupons WHERE coupon IS NOT NULL"

COUPON_USAGE_BY_EVENT_SQL = f"""
SELECT coupon_event, CAST(count(*) AS BIGINT) AS issued,
       CAST(count(*) FILTER (WHERE used) AS BIGINT) AS used,
       CAST(count(*) FILTER (WHERE used IS NOT TRUE AND expires_dt < DATE '{{as_of}}') AS BIGINT) AS expired_unused,
       CAST(count(*) FILTER (WHERE used) AS DOUBLE) / count(*) AS use_rate
FROM ({_DISTINCT_COUPONS}) GROUP BY coupon_event"""

BIRTHDAY_COUPON_GAPS_SQL = f"""
SELECT DISTINCT c.customer, c.birth, c.line_id FROM customers c
WHERE c.customer IS NOT NULL AND c.birth IS NOT NULL AND month(c.birth) = month(DATE '{{as_of}}')
  AND NOT EXISTS (SELECT 1 FROM ({_ELIGIBLE}) e WHERE e.is_birthday AND e.customer = c.customer)"""

EXPIRING_POINTS_SQL = """
SELECT DISTINCT customer, point, expires_dt, line_id,
       CAST(datediff('day', DATE '{as_of}', expires_dt) AS INTEGER) AS days_left
FROM customers
WHERE customer IS NOT NULL AND point > 0 AND expires_dt BETWEEN DATE '{as_of}' AND DATE '{as_of}' + INTERVAL 30 DAY"""
