"""Reference SQL (DuckDB dialect) for the restated revenue: every line is tested anew at every month end up to ``{as_of}``."""

from tsumiki.plans.loads_sql import CURRENT_ORDER_LINES_SQL
from tsumiki.plans.order_mart_sql import LINE_REVENUE_SQL

REVENUE_RESTATEMENT_SQL = f"""
WITH lines AS (
  SELECT DISTINCT c.id, date_trunc('month', c.ship_dt)::DATE AS ship_month, r.revenue,
         greatest(c.ship_dt, o.created_at)::DATE AS enters, least(c.cancel_dt, c.return_dt)::DATE AS leaves
  FROM ({CURRENT_ORDER_LINES_SQL}) c JOIN order_lines o ON o.id = c.id JOIN ({LINE_REVENUE_SQL}) r ON r.id = c.id
  WHERE c.ship_dt IS NOT NULL AND o.created_at IS NOT NULL),
closes AS (
  SELECT last_day(m::DATE) AS close, (m::DATE - 1) AS before
  FROM (SELECT unnest(generate_series((SELECT min(ship_month) FROM lines)::TIMESTAMP, TIMESTAMP '{{as_of}}', INTERVAL 1 MONTH)) AS m)
  WHERE last_day(m::DATE) <= DATE '{{as_of}}'),
tested AS (
  SELECT ship_month, close, revenue, enters <= close AND (leaves IS NULL OR leaves > close) AS now,
         enters <= before AND (leaves IS NULL OR leaves > before) AS earlier
  FROM lines, closes WHERE ship_month <= close)
SELECT ship_month, close, CAST(count(*) FILTER (WHERE now) AS BIGINT) AS lines,
       coalesce(sum(revenue) FILTER (WHERE now), 0) AS revenue,
       coalesce(sum(revenue) FILTER (WHERE now AND NOT earlier), 0) AS added,
       coalesce(sum(revenue) FILTER (WHERE earlier AND NOT now), 0) AS removed
FROM tested GROUP BY ship_month, close
QUALIFY bool_or(count(*) FILTER (WHERE now) > 0) OVER (PARTITION BY ship_month ORDER BY close)"""
