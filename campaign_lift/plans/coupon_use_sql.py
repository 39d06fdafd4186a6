"""DuckDB reference queries for the coupon jobs."""

from campaign_lift.plans.dataset_sql import ARM_MOMENTS, ORDERS, OUTCOMES, PANEL

_REDEMPTIONS = "redemptions AS (SELECT DISTINCT * FROM coupon_events WHERE event_type = 'redeemed')"

VARIANT_EFFECTS = f"""
WITH {PANEL},
variants AS (
    SELECT segment, coupon_type, coupon_value, count(*) AS size, avg(order_change) AS orders, avg(gmv_change) AS gmv
    FROM panel WHERE arm = 'test' GROUP BY ALL
),
controls AS (
    SELECT segment, count(*) AS size, avg(order_change) AS orders, avg(gmv_change) AS gmv
    FROM panel WHERE arm = 'control' GROUP BY ALL
)
SELECT variants.segment, coupon_type, coupon_value, variants.size AS customers,
       coalesce(controls.size, 0) AS control_customers,
       variants.orders - controls.orders AS order_effect, variants.gmv - controls.gmv AS gmv_effect,
       (row_number() OVER (
           PARTITION BY variants.segment
           ORDER BY round(gmv_effect, 6) DESC NULLS LAST, coupon_type NULLS LAST, coupon_value NULLS LAST
       ))::INT AS position
FROM variants LEFT JOIN controls ON variants.segment IS NOT DISTINCT FROM controls.segment
"""

COUPON_FUNNEL = """
WITH logs AS (
    SELECT coupon_id, min(event_ts) FILTER (event_type = 'sent') AS first_sent,
           list(event_ts) FILTER (event_type = 'opened') AS openings,
           list(event_ts) FILTER (event_type = 'redeemed') AS uses
    FROM coupon_events GROUP BY coupon_id
),
steps AS (SELECT *, list_min([time FOR time IN openings IF time >= first_sent]) AS first_opened FROM logs)
SELECT issued_ts::DATE AS issue_date, coupon_type, coupon_value, count(*) AS issued, count(first_sent) AS sent,
       count(first_opened) AS opened,
       count(*) FILTER (len([time FOR time IN uses IF time >= first_opened]) > 0) AS redeemed,
       count(*) FILTER (len(uses) > 0) AS redeemed_any
FROM coupons LEFT JOIN steps USING (coupon_id) GROUP BY issue_date, coupon_type, coupon_value
"""

REDEMPTION_AUDIT = f"""
WITH {ORDERS}, {_REDEMPTIONS},
checked AS (
    SELECT used.*,
           CASE WHEN coupon.coupon_id IS NULL THEN 'unknown_coupon'
                WHEN NOT EXISTS (FROM clean_orders WHERE order_id = used.order_id) THEN 'unknown_order'
                WHEN NOT EXISTS (FROM clean_orders WHERE order_id = used.order_id AND customer_id = coupon.customer_id)
                    THEN 'wrong_customer'
                WHEN event_ts < issued_ts OR event_ts >= expires_ts THEN 'out_of_period' END AS fault
    FROM redemptions AS used LEFT JOIN coupons AS coupon ON coupon.coupon_id = used.coupon_id
)
SELECT event_id, coupon_id, order_id, discount,
       coalesce(fault, CASE row_number() OVER (PARTITION BY coupon_id, fault ORDER BY event_ts, event_id)
                       WHEN 1 THEN 'valid' ELSE 'reused' END) AS verdict
FROM checked
"""

COUPON_PAYBACK = f"""
WITH {PANEL}, {_REDEMPTIONS},
costs AS (
    SELECT coupons.customer_id, count(*) AS uses, sum(discount) AS cost
    FROM redemptions JOIN coupons USING (coupon_id) GROUP BY ALL
),
control AS (SELECT sum(post_gmv) / nullif(sum(pre_gmv), 0) AS growth FROM panel WHERE arm = 'control'),
offers AS (
    SELECT coupon_type, coupon_value, count(*) AS customers, coalesce(sum(uses), 0)::BIGINT AS redemptions,
           coalesce(sum(cost), 0)::DECIMAL(28, 2) AS discount_cost,
           sum(post_gmv) - sum(pre_gmv) * (SELECT growth FROM control) AS incremental_gmv
    FROM panel LEFT JOIN costs USING (customer_id) WHERE arm = 'test' GROUP BY coupon_type, coupon_value
)
SELECT *, incremental_gmv - discount_cost AS net_gmv, incremental_gmv / nullif(discount_cost, 0) AS payback
FROM offers
"""

REDEEMER_EFFECT = f"""
WITH {OUTCOMES}, {_REDEMPTIONS},
flagged AS (
    SELECT *, EXISTS (
        FROM redemptions WHERE customer_id = outcomes.customer_id AND strftime(event_ts, '%Y-%m') = '2024-01'
    )::INT AS redeemed
    FROM outcomes
)
SELECT metric, test_uptake, control_uptake, diff AS assigned_effect,
       diff / nullif(test_uptake - control_uptake, 0) AS redeemer_effect
FROM (
    SELECT metric, avg(redeemed) FILTER (arm = 'test') AS test_uptake,
           avg(redeemed) FILTER (arm = 'control') AS control_uptake, {ARM_MOMENTS}
    FROM metrics LEFT JOIN flagged USING (metric) GROUP BY metric
)
"""

ORDER_ATTRIBUTION = f"""
WITH {ORDERS}
SELECT placed.order_id, placed.customer_id, order_ts, amount, event_id, coupon_id,
       (epoch_us(order_ts) - epoch_us(event_ts)) / 1e6 AS lag_seconds
FROM dated_orders AS placed
LEFT JOIN coupon_events AS opening ON opening.customer_id = placed.customer_id AND event_type = 'opened'
    AND event_ts BETWEEN order_ts - INTERVAL 72 HOUR AND order_ts
WHERE period = 'post'
QUALIFY row_number() OVER (
    PARTITION BY placed.order_id, placed.customer_id, order_ts, amount ORDER BY event_ts DESC, event_id DESC
) = 1
"""
