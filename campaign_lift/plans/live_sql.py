"""DuckDB reference queries for the streaming jobs' output tables after all input is processed."""

from campaign_lift.plans.dataset_sql import ASSIGNED, ORDERS, PANEL

STREAM_LABELLED_ORDERS = f"""
WITH {ORDERS}, {ASSIGNED}
SELECT order_id, customer_id, order_ts, amount, arm, period FROM dated_orders LEFT JOIN assigned USING (customer_id)
"""

STREAM_DAILY_ARM_TOTALS = f"""
WITH {PANEL}
SELECT arm, day, count(*) AS orders, count(DISTINCT customer_id) AS buyers, sum(amount)::DECIMAL(28, 2) AS gmv
FROM arm_orders
SEMI JOIN (FROM purchases WHERE received_ts <= order_ts + INTERVAL 72 HOUR)
    USING (order_id, customer_id, order_ts, amount)
GROUP BY arm, day
"""

STREAM_FREQUENCY_LIFT = f"""
WITH {PANEL}
SELECT arm, count(*) AS customers, count(*) FILTER (order_change > 0) AS customers_up,
       count(*) FILTER (order_change = 0) AS customers_flat, count(*) FILTER (order_change < 0) AS customers_down,
       avg(frequency_up) AS up_share
FROM panel GROUP BY arm
"""

STREAM_REACTIVATIONS = f"""
WITH {ORDERS},
times AS (SELECT customer_id, order_ts, min(order_id) AS order_id FROM clean_orders GROUP BY ALL)
SELECT customer_id, order_ts AS reactivated_ts,
       lag(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts) AS previous_ts, order_id
FROM times QUALIFY order_ts >= previous_ts + INTERVAL 60 DAY
"""

STREAM_REDEMPTION_ORDERS = f"""
WITH {ORDERS}
SELECT event_id, used.order_id, discount, placed.order_id IS NOT NULL AS matched, placed.customer_id, order_ts, amount
FROM (SELECT DISTINCT * FROM coupon_events WHERE event_type = 'redeemed') AS used
LEFT JOIN clean_orders AS placed ON placed.order_id = used.order_id
    AND order_ts BETWEEN event_ts - INTERVAL 15 MINUTE AND event_ts + INTERVAL 15 MINUTE
"""
