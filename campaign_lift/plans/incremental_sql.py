"""DuckDB reference queries that compute the expected final state of each incremental table as a full rebuild."""

from campaign_lift.plans.dataset_sql import LATEST_CHANGES, ORDERS, PANEL

MERGE_ORDER_CHANGES = f"WITH {ORDERS}, {LATEST_CHANGES} SELECT * FROM restated_orders"

INCREMENTAL_PANEL_REFRESH = f"""
WITH {PANEL},
arrivals AS (
    SELECT customer_id, min(received_ts) AS arrived
    FROM purchases JOIN dated_orders USING (order_id, customer_id, order_ts, amount)
    WHERE period IN ('pre', 'post')
    GROUP BY order_id, customer_id, order_ts, amount
),
batches AS (
    SELECT customer_id,
           max(CASE WHEN arrived < '2023-12-01' THEN 1 WHEN arrived < '2024-01-01' THEN 2
                    WHEN arrived < '2024-02-01' THEN 3 ELSE 4 END) AS last_batch
    FROM arrivals GROUP BY customer_id
)
SELECT customer_id, arm, pre_orders, post_orders, pre_gmv, post_gmv, last_batch
FROM panel LEFT JOIN batches USING (customer_id)
"""

LIFECYCLE_HISTORY = f"""
WITH {ORDERS},
monthly AS (SELECT customer_id, month, count(*) AS orders FROM dated_orders WHERE month < '2025-01-01' GROUP BY ALL),
calendar AS (
    SELECT customer_id, unnest(generate_series(min(month), DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month
    FROM monthly GROUP BY customer_id
),
labelled AS (
    SELECT *, CASE WHEN row_number() OVER history = 1 THEN 'new'
                   WHEN orders > 0 AND lag(orders) OVER history > 0 THEN 'active'
                   WHEN orders > 0 THEN 'reactivated' ELSE 'lapsed' END AS lifecycle
    FROM calendar LEFT JOIN monthly USING (customer_id, month)
    WINDOW history AS (PARTITION BY customer_id ORDER BY month)
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY month)
              - row_number() OVER (PARTITION BY customer_id, lifecycle ORDER BY month) AS run
    FROM labelled
)
SELECT customer_id, min(month) AS valid_from,
       nullif((max(month) + INTERVAL 1 MONTH)::DATE, DATE '2025-01-01') AS valid_to,
       lifecycle, coalesce(sum(orders), 0)::BIGINT AS orders
FROM runs GROUP BY customer_id, lifecycle, run
"""
