"""DuckDB reference queries for the ingestion jobs."""

from campaign_lift.plans.dataset_sql import ASSIGNED, ORDERS

LOAD_PURCHASES = f"WITH {ORDERS} SELECT * FROM clean_orders"

LOAD_ASSIGNMENTS = f"WITH {ASSIGNED} SELECT * FROM assigned"

IMPORT_ORDER_FEED = r"""
WITH documents AS (
    SELECT line_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS line FROM order_feed
),
fields AS (
    SELECT line_id, coalesce(json_type(line) = 'OBJECT', false) AS is_object,
           CASE WHEN json_type(line, '$.id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(line ->> '$.id' AS BIGINT) END AS order_id,
           CASE WHEN json_type(line, '$.buyer.id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(line ->> '$.buyer.id' AS BIGINT) END AS customer_id,
           CASE WHEN regexp_full_match(line ->> '$.created_at', '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}')
                THEN try_cast(line ->> '$.created_at' AS TIMESTAMP) END AS order_ts,
           CASE WHEN json_type(line, '$.total') = 'VARCHAR'
                 AND regexp_full_match(line ->> '$.total', '-?\d{1,16}\.\d\d')
                THEN try_cast(line ->> '$.total' AS DECIMAL(18, 2)) END AS amount
    FROM documents
),
good AS (SELECT * FROM fields WHERE COLUMNS(*) IS NOT NULL)
SELECT line_id,
       CASE WHEN line_id = min(line_id) OVER (PARTITION BY order_id, customer_id, order_ts, amount)
            THEN 'accepted' ELSE 'duplicate' END AS status,
       order_id, customer_id, order_ts, amount
FROM good
UNION ALL BY NAME
SELECT line_id, CASE WHEN is_object THEN 'invalid' ELSE 'malformed' END AS status
FROM fields ANTI JOIN good USING (line_id)
"""

INPUT_QUALITY_REPORT = """
WITH complete AS (
    SELECT * FROM purchases
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_ts IS NOT NULL AND amount IS NOT NULL
),
arrivals AS (
    SELECT order_id, customer_id, order_ts, amount, min(received_ts) AS received_ts FROM complete GROUP BY ALL
),
listings AS (SELECT DISTINCT * FROM assignments),
listed AS (
    SELECT count(*) > 1 AS conflicting,
           bool_or(arm IS NULL OR arm NOT IN ('test', 'control')) AS unknown,
           bool_or(arm = 'test' AND (coupon_type IS NULL OR coupon_value IS NULL)) AS no_offer
    FROM listings WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT 'null_field' AS rule, count(*) AS checked, count(*) - (SELECT count(*) FROM complete) AS failed
FROM purchases
UNION ALL
SELECT 'repeated_order', count(*), (SELECT count(*) FROM complete) - (SELECT count(*) FROM arrivals)
FROM purchases
UNION ALL
SELECT 'reused_order_id', count(*), count(*) FILTER (versions > 1)
FROM (SELECT count(*) OVER (PARTITION BY order_id) AS versions FROM arrivals)
UNION ALL
SELECT 'nonpositive_amount', count(*), count(*) FILTER (amount <= 0) FROM arrivals
UNION ALL
SELECT 'late_order', count(*), count(*) FILTER (received_ts > order_ts + INTERVAL 72 HOUR) FROM arrivals
UNION ALL
SELECT 'unassigned_order', count(*), (SELECT count(*) FROM arrivals ANTI JOIN assignments USING (customer_id))
FROM arrivals
UNION ALL
SELECT 'null_customer', count(*), count(*) - count(customer_id) FROM assignments
UNION ALL
SELECT 'repeated_assignment', count(*), count(*) - (SELECT count(*) FROM listings) FROM assignments
UNION ALL
SELECT 'conflicting_assignment', count(*), count(*) FILTER (conflicting) FROM listed
UNION ALL
SELECT 'unknown_arm', count(*), count(*) FILTER (unknown) FROM listed
UNION ALL
SELECT 'test_without_coupon', count(*), count(*) FILTER (no_offer) FROM listed
"""

TAG_PERIODS = f"WITH {ORDERS} SELECT * EXCLUDE (day, month) FROM dated_orders WHERE period <> 'later'"

ATTACH_ARMS = f"WITH {ORDERS}, {ASSIGNED} SELECT * FROM clean_orders JOIN assigned USING (customer_id)"

DOUBLE_SUBMITTED_ORDERS = f"""
WITH {ORDERS},
linked AS (
    SELECT *, lag(order_id) OVER same_amount AS previous_order_id,
           (epoch_us(order_ts) - epoch_us(lag(order_ts) OVER same_amount)) / 1e6 AS gap_seconds
    FROM clean_orders
    WINDOW same_amount AS (PARTITION BY customer_id, amount ORDER BY order_ts, order_id)
)
SELECT * EXCLUDE (gap_seconds),
       last_value(CASE WHEN gap_seconds IS NULL OR gap_seconds > 120 THEN order_id END IGNORE NULLS)
           OVER (PARTITION BY customer_id, amount ORDER BY order_ts, order_id) AS first_order_id,
       gap_seconds
FROM linked
QUALIFY gap_seconds <= 120
"""

ORDER_GAPS = f"""
WITH {ORDERS}
SELECT *, row_number() OVER history AS order_number,
       (epoch_us(order_ts) - epoch_us(lag(order_ts) OVER history)) / 1e6 AS gap_seconds,
       (sum(amount) OVER history)::DECIMAL(28, 2) AS running_gmv,
       count(*) OVER (
           PARTITION BY customer_id ORDER BY order_ts
           RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
       ) AS orders_prior_30d
FROM clean_orders
WINDOW history AS (PARTITION BY customer_id ORDER BY order_ts, order_id, amount)
"""
