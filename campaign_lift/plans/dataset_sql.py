"""Common table expressions shared by the DuckDB reference queries."""

ORDERS = """
clean_orders AS (
    SELECT DISTINCT order_id, customer_id, order_ts, amount
    FROM purchases
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_ts IS NOT NULL AND amount IS NOT NULL
),
dated_orders AS (
    SELECT *, order_ts::DATE AS day, date_trunc('month', order_ts)::DATE AS month,
           CASE WHEN order_ts < '2023-11-01' THEN 'older'
                WHEN order_ts < '2023-12-01' THEN 'lookback'
                WHEN order_ts < '2024-01-01' THEN 'pre'
                WHEN order_ts < '2024-02-01' THEN 'post'
                ELSE 'later' END AS period
    FROM clean_orders
)"""

ASSIGNED = """
assigned AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM assignments WHERE customer_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1 AND arm IN ('test', 'control')
),
arm_sizes AS (SELECT arm, count(*) AS customers FROM assigned GROUP BY arm)"""

PANEL = f"""{ORDERS}, {ASSIGNED},
arm_orders AS (SELECT * FROM dated_orders JOIN assigned USING (customer_id)),
buyers AS (
    SELECT customer_id, arm, period, count(*) AS orders, sum(amount) AS gmv,
           sign(gmv) * ((200 * abs(gmv) + orders)::HUGEINT // (2 * orders)) AS ticket_cents
    FROM arm_orders WHERE period IN ('pre', 'post') GROUP BY customer_id, arm, period
),
panel_counts AS (
    SELECT customer_id, arm, segment, coupon_type, coupon_value,
           count(*) FILTER (period = 'older') AS older_orders,
           count(*) FILTER (period = 'lookback') AS lookback_orders,
           count(*) FILTER (period = 'pre') AS pre_orders,
           count(*) FILTER (period = 'post') AS post_orders,
           coalesce(sum(amount) FILTER (period = 'pre'), 0)::DECIMAL(28, 2) AS pre_gmv,
           coalesce(sum(amount) FILTER (period = 'post'), 0)::DECIMAL(28, 2) AS post_gmv,
           count(*) FILTER (year(order_ts) = 2023) AS year_orders,
           coalesce(sum(amount) FILTER (year(order_ts) = 2023), 0)::DECIMAL(28, 2) AS year_gmv
    FROM assigned LEFT JOIN dated_orders USING (customer_id)
    GROUP BY ALL
),
panel AS (
    SELECT *,
           (post_orders > pre_orders)::INT AS frequency_up,
           post_orders - pre_orders AS order_change,
           post_gmv - pre_gmv AS gmv_change,
           CASE WHEN pre_orders > 0 AND lookback_orders > 0 THEN 'active'
                WHEN pre_orders > 0 AND older_orders > 0 THEN 'reactivated'
                WHEN pre_orders > 0 THEN 'new'
                WHEN lookback_orders + older_orders > 0 THEN 'lapsed'
                ELSE 'never' END AS lifecycle
    FROM panel_counts
)"""

OUTCOMES = f"""{PANEL},
metrics AS (SELECT unnest(['frequency_up', 'post_orders', 'post_gmv', 'order_change', 'gmv_change']) AS metric),
outcomes AS (
    SELECT *,
           unnest(['frequency_up', 'post_orders', 'post_gmv', 'order_change', 'gmv_change']) AS metric,
           unnest([frequency_up, post_orders, post_gmv, order_change, gmv_change]) AS value
    FROM panel
)"""

LATEST_CHANGES = """
latest_changes AS (
    SELECT *
    FROM order_changes
    WHERE change_type = 'delete'
       OR change_type = 'upsert' AND customer_id IS NOT NULL AND order_ts IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_ts DESC, change_id DESC) = 1
),
restated_orders AS (
    SELECT *, false AS changed FROM clean_orders ANTI JOIN latest_changes USING (order_id)
    UNION ALL
    SELECT order_id, customer_id, order_ts, amount, true FROM latest_changes WHERE change_type = 'upsert'
)"""

ARM_MOMENTS = """
    count(value) FILTER (arm = 'test') AS test_customers,
    count(value) FILTER (arm = 'control') AS control_customers,
    avg(value) FILTER (arm = 'test') AS test,
    avg(value) FILTER (arm = 'control') AS control,
    var_samp(value) FILTER (arm = 'test') AS test_variance,
    var_samp(value) FILTER (arm = 'control') AS control_variance,
    test - control AS diff,
    diff / nullif(control, 0) AS rel_diff,
    sqrt(test_variance / test_customers + control_variance / control_customers) AS std_error,
    diff / nullif(sqrt((test_variance + control_variance) / 2), 0) AS smd"""
"""A select list that compares ``value`` between the test and control arms."""

GROWTH_RATES = """
    100 * avg((post_orders > pre_orders)::INT) AS frequency_up_pct,
    100 * sum(post_orders - pre_orders) / nullif(sum(pre_orders), 0) AS order_growth_pct,
    100 * sum(post_gmv - pre_gmv)::DOUBLE / nullif(sum(pre_gmv), 0) AS gmv_growth_pct"""
"""A select list that aggregates panel rows into the three headline rates."""
