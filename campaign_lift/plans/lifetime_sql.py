"""DuckDB reference queries for the retention and lifetime value jobs."""

from campaign_lift.plans.dataset_sql import ARM_MOMENTS, ORDERS, PANEL

_LTV = f"""{PANEL},
realized AS (
    SELECT customer_id, arm, lifecycle, count(order_id) AS orders,
           coalesce(sum(amount / pow(1.01, datediff('month', DATE '2024-01-01', month))), 0) AS ltv
    FROM panel LEFT JOIN (FROM dated_orders WHERE year(order_ts) IN (2024, 2025)) USING (customer_id)
    GROUP BY ALL
)"""

EFFECT_BY_HORIZON = f"""
WITH {PANEL},
totals AS (
    SELECT horizon_days, arm, unnest(['orders_per_customer', 'gmv_per_customer']) AS metric,
           unnest([count(order_id), coalesce(sum(amount), 0)]) AS value
    FROM unnest([30, 90, 180, 365]) AS horizons(horizon_days)
    LEFT JOIN assigned ON true
    LEFT JOIN dated_orders ON dated_orders.customer_id = assigned.customer_id
        AND day - DATE '2024-01-01' BETWEEN 0 AND horizon_days - 1
    GROUP BY horizon_days, assigned.customer_id, arm
)
SELECT horizon_days, metric, test, control, diff
FROM (SELECT horizon_days, metric, {ARM_MOMENTS} FROM totals GROUP BY horizon_days, metric)
"""

WEEKLY_EVENT_STUDY = f"""
WITH {PANEL},
weekly AS (
    SELECT week::INT AS week, customer_id, arm, count(order_id) AS orders
    FROM range(-26, 26) AS weeks(week)
    LEFT JOIN assigned ON true
    LEFT JOIN (SELECT *, floor((day - DATE '2024-01-01') / 7) AS week FROM dated_orders) USING (customer_id, week)
    GROUP BY ALL
),
changes AS (SELECT *, orders - max(orders) FILTER (week = -1) OVER (PARTITION BY customer_id) AS value FROM weekly)
SELECT week, test_orders AS test, control_orders AS control, diff AS effect, std_error
FROM (
    SELECT week, avg(orders) FILTER (arm = 'test') AS test_orders,
           avg(orders) FILTER (arm = 'control') AS control_orders, {ARM_MOMENTS}
    FROM changes GROUP BY week
)
"""

RETENTION_CURVE = f"""
WITH {PANEL},
calendar AS (
    SELECT arm, count(*) FILTER (pre_orders > 0) AS cohort_size, unnest(range(12))::INT AS month_offset
    FROM panel GROUP BY arm
),
cohort_orders AS (
    SELECT arm, customer_id, datediff('month', DATE '2024-01-01', month) AS month_offset
    FROM panel JOIN dated_orders USING (customer_id) WHERE pre_orders > 0
)
SELECT arm, month_offset, cohort_size, count(DISTINCT customer_id) AS buyers,
       buyers / nullif(cohort_size, 0) AS retained_share
FROM calendar LEFT JOIN cohort_orders USING (arm, month_offset) GROUP BY arm, month_offset, cohort_size
"""

CUSTOMER_LTV = f"WITH {_LTV} SELECT * EXCLUDE (lifecycle) FROM realized"

LTV_COMPARISON = f"""
WITH {_LTV}
SELECT coalesce(lifecycle, 'all') AS scope, test_customers, control_customers, test, control, diff, rel_diff, std_error
FROM (SELECT lifecycle, {ARM_MOMENTS} FROM (SELECT *, ltv AS value FROM realized) GROUP BY ROLLUP (lifecycle))
"""

TIME_TO_REPEAT_ORDER = f"""
WITH {PANEL},
starts AS (SELECT customer_id, min(day) AS started FROM arm_orders WHERE period = 'post' GROUP BY customer_id),
durations AS (
    SELECT arm, min(day) FILTER (day > started AND day <= '2024-03-31') AS repeated_on,
           (coalesce(repeated_on, DATE '2024-03-31') - started)::INT AS days
    FROM starts JOIN arm_orders USING (customer_id) GROUP BY customer_id, arm, started
),
endings AS (
    SELECT arm, days, (sum(count(*)) OVER (PARTITION BY arm ORDER BY days DESC))::BIGINT AS at_risk,
           count(repeated_on) AS repeated, count(*) - count(repeated_on) AS censored
    FROM durations GROUP BY arm, days
)
SELECT *, product(1 - repeated / at_risk) OVER (PARTITION BY arm ORDER BY days) AS survival FROM endings
"""

COHORT_RETENTION = f"""
WITH {ORDERS},
members AS (
    SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM dated_orders WHERE month < '2025-01-01'
),
calendar AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(cohort, DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month
    FROM members GROUP BY cohort
),
triangle AS (
    SELECT cohort, datediff('month', cohort, month)::INT AS month_offset, cohort_size,
           count(DISTINCT customer_id) AS buyers, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS gmv
    FROM calendar LEFT JOIN members USING (cohort, month) GROUP BY ALL
)
SELECT *, buyers / cohort_size AS retained_share,
       sum(gmv) OVER (PARTITION BY cohort ORDER BY month_offset) / cohort_size AS value_per_customer
FROM triangle
"""

LIFECYCLE_TRANSITIONS = f"""
WITH {PANEL},
calendar AS (
    SELECT customer_id, arm, list(DISTINCT month) AS active_months, min(month) AS first_month,
           unnest(generate_series(DATE '2022-12-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS shown
    FROM assigned LEFT JOIN dated_orders USING (customer_id) GROUP BY customer_id, arm
),
states AS (
    SELECT customer_id, arm, shown AS month, list_contains(active_months, shown) AS bought,
           CASE WHEN bought AND list_contains(active_months, (shown - INTERVAL 1 MONTH)::DATE) THEN 'active'
                WHEN bought AND first_month < shown THEN 'reactivated'
                WHEN bought THEN 'new' WHEN first_month < shown THEN 'lapsed' ELSE 'never' END AS to_state
    FROM calendar
),
moves AS (SELECT *, lag(to_state) OVER (PARTITION BY customer_id ORDER BY month) AS from_state FROM states)
SELECT arm, month, from_state, to_state, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY arm, month, from_state) AS transition_share
FROM moves WHERE from_state IS NOT NULL GROUP BY arm, month, from_state, to_state
"""

RFM_SEGMENTS = f"""
WITH {ORDERS},
yearly AS (
    SELECT customer_id, (DATE '2024-01-01' - max(day))::INT AS recency_days, count(*) AS orders,
           sum(amount)::DECIMAL(28, 2) AS gmv
    FROM dated_orders WHERE year(order_ts) = 2023 GROUP BY customer_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY gmv) - 1) // count(*) OVER ())::INT AS m_score
FROM yearly
"""
