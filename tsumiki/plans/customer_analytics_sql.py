"""Reference SQL (DuckDB dialect) for the customer, subscription, basket and hygiene analyses.

``{as_of}`` (and ``{as_of_1}``, ``{as_of_2}``) are ISO dates. Statements that
reuse a mart statement embed it as a subquery.
"""

from tsumiki.plans import order_mart_sql as OM
from tsumiki.sources.tables import SCHEMAS

_DAYS = f"WITH {OM.BASE_CTES}, days AS (SELECT DISTINCT customer, order_date FROM base)"
_GAPS = ("gaps AS (SELECT customer, order_date, datediff('day', lag(order_date) OVER "
         "(PARTITION BY customer ORDER BY order_date), order_date) AS gap FROM days)")

REPURCHASE_INTERVAL_SQL = f"""{_DAYS}, {_GAPS}
SELECT customer, CAST(count(*) AS BIGINT) AS gaps, CAST(min(gap) AS INTEGER) AS min_gap,
       CAST(max(gap) AS INTEGER) AS max_gap, avg(gap) AS mean_gap
FROM gaps WHERE gap IS NOT NULL GROUP BY customer"""

REACTIVATED_CUSTOMERS_SQL = f"""{_DAYS}, {_GAPS}
SELECT customer, max(order_date) AS returned_on, CAST(arg_max(gap, order_date) AS INTEGER) AS gap_days
FROM gaps WHERE gap > 365 GROUP BY customer"""

COHORT_RETENTION_SQL = f"""WITH {OM.BASE_CTES},
months AS (SELECT DISTINCT customer, CAST(date_trunc('month', order_date) AS DATE) AS m FROM base),
c AS (SELECT customer, m, min(m) OVER (PARTITION BY customer) AS cm FROM months),
sizes AS (SELECT cm, CAST(count(DISTINCT customer) AS BIGINT) AS cohort_size FROM c GROUP BY cm)
SELECT c.cm AS cohort_month, CAST((year(c.m) - year(c.cm)) * 12 + month(c.m) - month(c.cm) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS customers, any_value(sizes.cohort_size) AS cohort_size
FROM c JOIN sizes ON sizes.cm = c.cm GROUP BY 1, 2"""


def _score(col: str, order: str) -> str:
    return (f"CAST(1 + floor(5 * (rank() OVER (ORDER BY {col} {order}) - 1) / count(*) OVER ()) AS INTEGER)")


RFM_SEGMENTS_SQL = f"""
SELECT customer, r_score, f_score, m_score,
       'R' || r_score || 'F' || f_score || 'M' || m_score AS segment
FROM (SELECT customer, {_score('days_from_last_purchase', 'DESC NULLS FIRST')} AS r_score,
             {_score('order_times', 'ASC NULLS FIRST')} AS f_score,
             {_score('two_year_ltv', 'ASC NULLS FIRST')} AS m_score
      FROM ({OM.CUSTOMER_ORDER_MART_SQL}))"""

F_RANK_TRANSITION_SQL = f"""
SELECT coalesce(a.f_rank, 'F0') AS from_rank, coalesce(b.f_rank, 'F0') AS to_rank, CAST(count(*) AS BIGINT) AS customers
FROM ({OM.CUSTOMER_FREQUENCY_RANK_SQL.replace('{as_of}', '{as_of_1}')}) a
FULL OUTER JOIN ({OM.CUSTOMER_FREQUENCY_RANK_SQL.replace('{as_of}', '{as_of_2}')}) b ON a.customer = b.customer
GROUP BY 1, 2"""

FIRST_PURCHASE_PATHS_SQL = f"""
SELECT first_goods_type, second_goods_type, CAST(count(*) AS BIGINT) AS customers
FROM ({OM.CUSTOMER_BASKETS_SQL}) GROUP BY 1, 2"""

DORMANT_CUSTOMER_TARGETS_SQL = f"""
SELECT DISTINCT m.customer, c.line_id, m.days_from_last_skincare
FROM ({OM.CUSTOMER_ORDER_MART_SQL}) m JOIN customers c ON c.customer = m.customer
WHERE NOT m.skincare_active AND m.skincare_order_times > 0"""

TRIAL_TO_SUBSCRIPTION_CONVERSION_SQL = f"""WITH {OM.BASE_CTES},
t AS (SELECT customer, goods_type AS trial_kit, min(ship_date) AS trial_date FROM base
      WHERE goods_type IN ('メイクトライアル', 'モイスチャートライアル', 'バランシングトライアル', 'バイタライジングトライアル')
      GROUP BY ALL HAVING min(ship_date) IS NOT NULL),
s AS (SELECT DISTINCT customer, ship_date FROM base WHERE regular > 0 AND ship_date IS NOT NULL),
flagged AS (SELECT t.*, EXISTS (SELECT 1 FROM s WHERE s.customer = t.customer
                                AND datediff('day', t.trial_date, s.ship_date) BETWEEN 0 AND 90) AS conv FROM t)
SELECT trial_kit, CAST(count(*) AS BIGINT) AS trial_customers,
       CAST(count(*) FILTER (WHERE conv) AS BIGINT) AS converted,
       count(*) FILTER (WHERE conv) / count(*) AS conversion_rate
FROM flagged GROUP BY trial_kit"""

TOP_CUSTOMERS_PER_LINE_SQL = f"""WITH {OM.BASE_CTES},
per AS (SELECT category_line, customer, sum(revenue) AS revenue FROM base
        WHERE category_line IS NOT NULL
          AND ship_date BETWEEN CAST(DATE '{{as_of}}' - INTERVAL 364 DAY AS DATE) AND DATE '{{as_of}}'
        GROUP BY ALL)
SELECT category_line, rank, customer, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_line ORDER BY revenue DESC NULLS LAST, customer)
                 AS INTEGER) AS rank FROM per)
WHERE rank <= 5"""

_DISTINCT_LINES = "SELECT DISTINCT * FROM order_lines WHERE id IS NOT NULL"

SUBSCRIPTION_SHIPMENTS_SQL = f"""
WITH subs AS (SELECT regular_sales, min(customer) AS customer, min(create_dt) AS contract_start,
                     bool_or(event = '解約') AS cancelled
              FROM regulars WHERE regular_sales IS NOT NULL GROUP BY 1),
sh AS (SELECT regular_sales, count(DISTINCT order_id) AS shipments, min(CAST(ship_dt AS DATE)) AS first_ship_date,
              max(CAST(ship_dt AS DATE)) AS last_ship_date
       FROM ({_DISTINCT_LINES})
       WHERE cancel_dt IS NULL AND return_dt IS NULL AND regular_sales IS NOT NULL AND regular > 0
         AND ship_dt IS NOT NULL GROUP BY 1)
SELECT s.regular_sales, s.customer, s.contract_start, CAST(coalesce(sh.shipments, 0) AS BIGINT) AS shipments,
       sh.first_ship_date, sh.last_ship_date, coalesce(s.cancelled, FALSE) AS cancelled
FROM subs s LEFT JOIN sh ON sh.regular_sales = s.regular_sales"""

SUBSCRIPTION_CHURN_BY_COHORT_SQL = f"""
SELECT CAST(date_trunc('month', contract_start) AS DATE) AS start_month, CAST(count(*) AS BIGINT) AS subscriptions,
       CAST(count(*) FILTER (WHERE cancelled) AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE shipments >= 3) AS BIGINT) AS reached_3,
       CAST(count(*) FILTER (WHERE shipments >= 6) AS BIGINT) AS reached_6
FROM ({SUBSCRIPTION_SHIPMENTS_SQL}) GROUP BY 1"""

CUSTOMER_IDENTITY_RESOLUTION_SQL = """
WITH RECURSIVE codes AS (SELECT DISTINCT customer, guid, line_id FROM customers WHERE customer IS NOT NULL),
links AS (SELECT DISTINCT a.customer AS x, b.customer AS y FROM codes a JOIN codes b
          ON a.guid = b.guid OR a.line_id = b.line_id),
reach(x, y) AS (SELECT x, y FROM links UNION SELECT r.x, l.y FROM reach r JOIN links l ON l.x = r.y)
SELECT x AS customer, min(y) AS person_id, CAST(count(DISTINCT y) AS BIGINT) AS group_size
FROM (SELECT x, y FROM reach UNION SELECT customer, customer FROM codes) GROUP BY x"""

ORPHAN_ORDER_LINES_SQL = """
SELECT id, customer, goods,
       CASE WHEN nc AND ng THEN 'both' WHEN nc THEN 'customer' ELSE 'goods' END AS reason
FROM (SELECT DISTINCT o.id, o.customer, o.goods,
             NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer = o.customer) AS nc,
             NOT EXISTS (SELECT 1 FROM goods_work g WHERE g.goods = o.goods) AS ng
      FROM order_lines o WHERE o.id IS NOT NULL)
WHERE nc OR ng"""

DUPLICATE_ORDER_LINES_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS copies FROM order_lines WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

LATE_ARRIVING_LINES_SQL = """
SELECT CAST(created_at AS DATE) AS arrival_date, site, CAST(count(*) AS BIGINT) AS late_lines,
       CAST(max(trunc((epoch_us(created_at) - epoch_us(order_dt)) / 86400000000.0)) AS INTEGER) AS max_delay_days
FROM (SELECT DISTINCT id, order_dt, created_at, site FROM order_lines WHERE id IS NOT NULL)
WHERE created_at > order_dt + INTERVAL 24 HOUR GROUP BY ALL"""


def _profile(table: str) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
             f"CAST(count(*) - count({c}) AS BIGINT) AS nulls, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values "
             f"FROM {table}" for c in SCHEMAS[table].fieldNames()]
    return "\nUNION ALL ".join(parts)


SOURCE_TABLE_PROFILE_SQL = "\nUNION ALL ".join(_profile(t) for t in SCHEMAS)

_VALID_DISTINCT = (f"SELECT * FROM ({_DISTINCT_LINES}) WHERE cancel_dt IS NULL AND return_dt IS NULL "
                   "AND order_id IS NOT NULL")

PRODUCT_PAIR_COOCCURRENCE_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, goods FROM ({_VALID_DISTINCT}) WHERE goods IS NOT NULL)
SELECT x.goods AS goods_a, y.goods AS goods_b, CAST(count(*) AS BIGINT) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.goods < y.goods
GROUP BY ALL HAVING count(*) >= 3"""

ASSOCIATION_RULES_SQL = f"""
WITH v AS ({_VALID_DISTINCT}),
nb AS (SELECT count(DISTINCT order_id) AS n FROM v),
b AS (SELECT DISTINCT order_id, goods FROM v WHERE goods IS NOT NULL),
s AS (SELECT goods, count(*) AS c FROM b GROUP BY goods),
p AS (SELECT x.goods AS a, y.goods AS b2, count(*) AS ab FROM b x JOIN b y
      ON x.order_id = y.order_id AND x.goods <> y.goods GROUP BY ALL HAVING count(*) >= 3)
SELECT p.a AS antecedent, p.b2 AS consequent, CAST(p.ab AS BIGINT) AS orders, p.ab / nb.n AS support,
       p.ab / sa.c AS confidence, (p.ab / sa.c) / (sb.c / nb.n) AS lift
FROM p JOIN s sa ON sa.goods = p.a JOIN s sb ON sb.goods = p.b2, nb
WHERE p.ab / sa.c >= 0.1"""

SUBSCRIPTION_CYCLE_ADHERENCE_SQL = """
WITH days AS (
  SELECT DISTINCT regular_sales, CAST(ship_dt AS DATE) AS day FROM order_lines
  WHERE cancel_dt IS NULL AND return_dt IS NULL AND regular > 0 AND ship_dt IS NOT NULL),
pairs AS (SELECT *, lag(day) OVER (PARTITION BY regular_sales ORDER BY day) AS before FROM days),
judged AS (
  SELECT regular_sales, day - before AS gap,
         coalesce((SELECT cycle_days FROM regulars r WHERE r.regular_sales = p.regular_sales AND CAST(create_dt AS DATE) <= day
                   ORDER BY create_dt DESC, cycle_days LIMIT 1),
                  (SELECT min(cycle_days) FROM regulars r WHERE r.regular_sales = p.regular_sales)) AS cycle,
         EXISTS (SELECT 1 FROM regulars r WHERE r.regular_sales = p.regular_sales AND event = 'スキップ'
                 AND CAST(create_dt AS DATE) > before AND CAST(create_dt AS DATE) <= day) AS skip
  FROM pairs p WHERE before IS NOT NULL)
SELECT regular_sales, CAST(count(*) FILTER (WHERE gap <= cycle) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE gap > cycle AND NOT skip) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE gap > cycle AND skip) AS BIGINT) AS skipped,
       on_time / nullif(on_time + late + skipped, 0) AS on_time_rate
FROM (SELECT DISTINCT regular_sales FROM regulars) LEFT JOIN judged USING (regular_sales) GROUP BY regular_sales"""

SUBSCRIPTION_SHIPMENT_PLAN_SQL = """
WITH known AS (SELECT * FROM regulars WHERE CAST(create_dt AS DATE) <= DATE '{as_of}'),
current_rows AS (SELECT * FROM known k WHERE create_dt = (SELECT max(create_dt) FROM known m WHERE m.regular_sales = k.regular_sales)),
terms AS (
  SELECT regular_sales, arg_max(struct_pack(n := next_ship_date, c := cycle_days, g := goods),
                                struct_pack(n := coalesce(next_ship_date, DATE '0001-01-01'), c := cycle_days, g := goods)) AS t
  FROM current_rows GROUP BY regular_sales HAVING NOT bool_or(event = '休止')),
running AS (
  SELECT t.n AS next_day, t.c AS cycle, t.g AS goods FROM terms WHERE regular_sales NOT IN (
    SELECT regular_sales FROM regulars WHERE event = '解約' AND (create_dt IS NULL OR CAST(create_dt AS DATE) <= DATE '{as_of}')))
SELECT goods, due_date, CAST(count(*) AS BIGINT) AS shipments
FROM running, (SELECT DATE '{as_of}' + CAST(i AS INTEGER) AS due_date FROM range(1, 31) r(i))
WHERE due_date = next_day OR (cycle >= 1 AND due_date > next_day AND (due_date - next_day) % cycle = 0)
GROUP BY ALL"""

SUBSCRIPTION_MOVEMENTS_SQL = """
WITH ends AS (
  SELECT m::DATE AS month, last_day(m::DATE) AS day FROM (SELECT unnest(generate_series(
    (SELECT date_trunc('month', min(create_dt)) FROM regulars)::TIMESTAMP, TIMESTAMP '{last_month}', INTERVAL 1 MONTH)) AS m)),
codes AS (SELECT DISTINCT regular_sales FROM regulars WHERE regular_sales IS NOT NULL),
known AS (
  SELECT regular_sales, month, event, create_dt, max(create_dt) OVER (PARTITION BY regular_sales, month) AS latest
  FROM codes JOIN regulars USING (regular_sales), ends
  WHERE CAST(create_dt AS DATE) <= day OR (create_dt IS NULL AND event = '解約')),
standing AS (
  SELECT regular_sales, month, CASE WHEN bool_or(k.event = '解約') THEN 'closed' WHEN max(k.latest) IS NULL THEN 'none'
           WHEN bool_or(k.event = '休止' AND k.create_dt = k.latest) THEN 'paused' ELSE 'running' END AS now
  FROM codes CROSS JOIN ends LEFT JOIN known k USING (regular_sales, month) GROUP BY regular_sales, month),
steps AS (SELECT month, now, lag(now, 1, 'none') OVER (PARTITION BY regular_sales ORDER BY month) AS before FROM standing)
SELECT month, CAST(count(*) FILTER (WHERE now = 'running') AS BIGINT) AS running,
       CAST(count(*) FILTER (WHERE before = 'none' AND now = 'running') AS BIGINT) AS started,
       CAST(count(*) FILTER (WHERE before = 'paused' AND now = 'running') AS BIGINT) AS resumed,
       CAST(count(*) FILTER (WHERE before = 'running' AND now = 'paused') AS BIGINT) AS paused,
       CAST(count(*) FILTER (WHERE before = 'running' AND now = 'closed') AS BIGINT) AS cancelled
FROM steps GROUP BY month"""

COUPON_REMINDER_TARGETS_SQL = f"""
SELECT c.customer, c.line_id, CAST(count(DISTINCT p.coupon) AS BIGINT) AS due_coupons, min(p.expires_dt) AS first_expires_dt,
       max(p.discount_yen) AS max_discount_yen, any_value(m.f_rank) AS f_rank,
       any_value(m.days_from_last_purchase) AS days_from_last_purchase, any_value(m.skincare_active) AS skincare_active
FROM customers c JOIN coupons p ON p.customer = c.customer LEFT JOIN ({OM.CUSTOMER_ORDER_MART_SQL}) m ON m.customer = c.customer
WHERE c.line_id IS NOT NULL AND p.coupon IS NOT NULL AND p.used IS DISTINCT FROM true AND p.s_dt <= DATE '{{as_of}}'
  AND p.expires_dt BETWEEN DATE '{{as_of}}' AND DATE '{{as_of}}' + 7
GROUP BY c.customer, c.line_id"""

REPEAT_TRIAL_BUYERS_SQL = f"""
SELECT person_id, goods_type AS trial_kit, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer) AS BIGINT) AS customer_codes,
       min(CAST(order_dt AS DATE)) AS first_order_date, max(CAST(order_dt AS DATE)) AS last_order_date
FROM order_lines JOIN ({OM.GOODS_TYPE_OF_SKU_SQL}) USING (goods) JOIN ({CUSTOMER_IDENTITY_RESOLUTION_SQL}) USING (customer)
WHERE id IS NOT NULL AND cancel_dt IS NULL AND return_dt IS NULL
  AND goods_type IN ('メイクトライアル', 'モイスチャートライアル', 'バランシングトライアル', 'バイタライジングトライアル')
GROUP BY ALL HAVING count(DISTINCT order_id) >= 2"""
