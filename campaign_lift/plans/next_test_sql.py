"""DuckDB reference queries for the seasonality and experiment design jobs."""

from campaign_lift.plans.dataset_sql import ORDERS, PANEL

_INDEX = f"""{ORDERS},
rates AS (
    SELECT month, count(order_id) AS orders, orders / day(last_day(month)) AS rate
    FROM (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month)
    LEFT JOIN dated_orders USING (month) GROUP BY month
),
ratios AS (
    SELECT month(month) AS number, orders, rate / nullif(avg(rate) OVER (PARTITION BY year(month)), 0) AS ratio
    FROM rates
),
seasons AS (
    SELECT number::INT AS month, sum(orders)::BIGINT AS orders, avg(ratio) AS seasonal_index
    FROM ratios GROUP BY number
)"""

SEASONAL_INDEX = f"WITH {_INDEX} SELECT * FROM seasons"

LEAST_SEASONAL_WINDOWS = f"""
WITH {_INDEX},
scored AS (
    SELECT a.month AS first_month, b.month AS second_month, a.seasonal_index AS first_index,
           b.seasonal_index AS second_index, abs(first_index - 1) + abs(second_index - 1) AS score
    FROM seasons AS a JOIN seasons AS b ON b.month = a.month % 12 + 1
)
SELECT (row_number() OVER (ORDER BY round(score, 9), first_month))::INT AS position, *
FROM scored WHERE score IS NOT NULL QUALIFY position <= 3
"""

SEASONALLY_ADJUSTED_GROWTH = f"""
WITH {PANEL},
established AS (
    SELECT *, unnest(['orders', 'gmv']) AS metric, unnest([1, amount]) AS value
    FROM arm_orders WHERE customer_id IN (SELECT customer_id FROM arm_orders WHERE order_ts < '2022-12-01')
),
swings AS (
    SELECT arm, metric, count(DISTINCT customer_id) AS customers,
           coalesce(sum(value) FILTER (month = '2024-01-01'), 0)
               / nullif(sum(value) FILTER (month = '2023-12-01'), 0) AS swing,
           coalesce(sum(value) FILTER (month = '2023-01-01'), 0)
               / nullif(sum(value) FILTER (month = '2022-12-01'), 0) AS usual
    FROM established GROUP BY arm, metric
)
SELECT arm, metric, customers, 100 * (swing - 1) AS growth_pct, 100 * (usual - 1) AS prior_growth_pct,
       100 * (swing / nullif(usual, 0) - 1) AS adjusted_growth_pct
FROM swings
"""

NEXT_TEST_SAMPLE_SIZE = f"""
WITH {PANEL},
customer_months AS (
    SELECT number, controls.customer_id, count(order_id) AS orders, coalesce(sum(amount), 0) AS gmv
    FROM range(1, 13) AS months(number)
    LEFT JOIN assigned AS controls ON arm = 'control'
    LEFT JOIN dated_orders ON dated_orders.customer_id = controls.customer_id AND month = make_date(2024, number, 1)
    GROUP BY ALL
),
moments AS (
    SELECT number::INT AS month, metric, unnest([1, 2, 5, 10]) AS lift_pct,
           avg(value) FILTER (customer_id IS NOT NULL) AS mean, var_samp(value) AS variance
    FROM (
        SELECT *, unnest(['bought', 'orders', 'gmv']) AS metric, unnest([sign(orders), orders, gmv]) AS value
        FROM customer_months
    )
    GROUP BY number, metric
)
SELECT *, 2 * pow(1.959964 + 0.841621, 2) * variance / pow(nullif(mean, 0) * lift_pct / 100, 2) AS customers_per_arm
FROM moments
"""

PAIRED_ASSIGNMENT = f"""
WITH {ORDERS},
history AS (
    SELECT customer_id, count(*) FILTER (month = '2024-12-01') AS pre,
           count(*) FILTER (month = '2024-11-01') AS lookback,
           count(*) FILTER (month < '2024-12-01') AS earlier,
           coalesce(sum(amount) FILTER (month = '2024-12-01'), 0) AS gmv
    FROM shoppers LEFT JOIN dated_orders USING (customer_id) GROUP BY customer_id
),
numbered AS (
    SELECT customer_id,
           CASE WHEN pre > 0 AND lookback > 0 THEN 'active' WHEN pre > 0 AND earlier > 0 THEN 'reactivated'
                WHEN pre > 0 THEN 'new' WHEN earlier > 0 THEN 'lapsed' ELSE 'never' END AS lifecycle,
           least(pre, 5)::INT AS order_band, floor(gmv / 50)::BIGINT AS gmv_band,
           row_number() OVER lottery AS place, place % 2 = 0 OR lead(customer_id) OVER lottery IS NOT NULL AS paired
    FROM history
    WINDOW lottery AS (PARTITION BY lifecycle, order_band, gmv_band ORDER BY md5('42:' || customer_id), customer_id)
)
SELECT * EXCLUDE (place, paired), CASE WHEN paired THEN (place + 1) // 2 END AS pair_number,
       CASE WHEN paired THEN ['control', 'test'][1 + place % 2] END AS arm
FROM numbered
"""
