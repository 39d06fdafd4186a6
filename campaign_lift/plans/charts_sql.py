"""DuckDB reference queries for the chart jobs that return exact results."""

from campaign_lift.plans.dataset_sql import PANEL

BOXPLOT_STATS = f"""
WITH {PANEL},
measured AS (
    SELECT arm, period, 'amount' AS measure, (amount::DECIMAL(28, 2) * 100)::DOUBLE AS cents
    FROM arm_orders WHERE period IN ('pre', 'post')
    UNION ALL
    SELECT arm, period, unnest(['orders', 'gmv', 'ticket']),
           unnest([orders * 100, (gmv * 100)::HUGEINT, ticket_cents])::DOUBLE
    FROM buyers
),
boxes AS (
    SELECT arm, period, measure, quantile_cont(cents, [0.25, 0.5, 0.75]) AS box FROM measured GROUP BY ALL
),
fenced AS (
    SELECT *, cents BETWEEN box[1] - 1.5 * (box[3] - box[1]) AND box[3] + 1.5 * (box[3] - box[1]) AS inside
    FROM measured JOIN boxes USING (arm, period, measure)
)
SELECT arm, period, measure, count(*) AS n, box[1] / 100 AS q1, box[2] / 100 AS median, box[3] / 100 AS q3,
       min(cents) FILTER (inside) / 100 AS whisker_low, max(cents) FILTER (inside) / 100 AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY arm, period, measure, box
"""

TICKET_DISTRIBUTION = f"""
WITH {PANEL},
tickets AS (
    SELECT 'order' AS grain, arm, period, amount::DOUBLE AS ticket FROM arm_orders WHERE period IN ('pre', 'post')
    UNION ALL
    SELECT 'customer', arm, period, gmv / orders FROM buyers
)
SELECT grain, arm, period, count(*) AS n, avg(ticket) AS mean, stddev_samp(ticket) AS stddev,
       quantile_cont(ticket, 0.1) AS p10, quantile_cont(ticket, 0.25) AS p25, quantile_cont(ticket, 0.5) AS p50,
       quantile_cont(ticket, 0.75) AS p75, quantile_cont(ticket, 0.9) AS p90
FROM tickets GROUP BY grain, arm, period
"""

QUANTILE_EFFECTS = f"""
WITH {PANEL},
spends AS (SELECT arm, unnest(['pre', 'post']) AS period, unnest([pre_gmv, post_gmv])::DOUBLE AS gmv FROM panel),
cuts AS (
    SELECT arm, period, unnest([50, 60, 70, 80, 90, 95, 99]) AS percentile,
           unnest(quantile_cont(gmv, [0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99])) AS cut
    FROM spends GROUP BY arm, period
)
SELECT period, percentile, max(cut) FILTER (arm = 'test') AS test, max(cut) FILTER (arm = 'control') AS control,
       test - control AS diff
FROM cuts GROUP BY period, percentile
"""

COMPARISON_SERIES = f"""
WITH {PANEL},
days AS (
    SELECT *, unnest(generate_series(DATE '2023-12-01', DATE '2024-01-31', INTERVAL 1 DAY))::DATE AS day
    FROM arm_sizes
),
calendar AS (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM days),
totals AS (
    SELECT arm, customers, grain, date_trunc(grain, day)::DATE AS bucket, count(order_id) AS orders,
           count(DISTINCT customer_id) AS buyers, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS gmv
    FROM calendar LEFT JOIN arm_orders USING (arm, day) GROUP BY ALL
)
SELECT * EXCLUDE (customers), orders / customers AS orders_per_customer,
       buyers / customers AS buyers_per_customer, gmv / customers AS gmv_per_customer
FROM totals
"""

ROLLING_ACTIVE_BUYERS = f"""
WITH {PANEL},
days AS (
    SELECT *, unnest(generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM arm_sizes
),
reach AS (
    SELECT arm, customer_id, age, day + age::INT AS day
    FROM (SELECT DISTINCT arm, customer_id, day, unnest(range(28)) AS age FROM arm_orders)
)
SELECT arm, day, count(DISTINCT customer_id) FILTER (age < 1) AS buyers_1d,
       count(DISTINCT customer_id) FILTER (age < 7) AS buyers_7d,
       count(DISTINCT customer_id) AS buyers_28d, buyers_28d / customers AS active_share
FROM days LEFT JOIN reach USING (arm, day) GROUP BY arm, day, customers
"""
