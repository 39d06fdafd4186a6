"""DuckDB reference queries for the results of the retest (the second campaign)."""

PARTICIPANT_OUTCOMES = """
participants AS (
    FROM (SELECT DISTINCT * FROM retest_assignments WHERE customer_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1 AND probability > 0
),
placed AS (SELECT DISTINCT *, month(order_ts) AS month FROM retest_orders WHERE year(order_ts) = 2025),
participant_outcomes AS (
    SELECT customer_id, segment, coupon_type, coupon_value, 1 / probability::DOUBLE AS weight,
           coupon_type IS NULL AND coupon_value IS NULL AS is_control,
           (count(*) FILTER (month = 5) > count(*) FILTER (month = 4))::INT AS frequency_up,
           coalesce(sum(amount) FILTER (month = 5), 0) AS gmv,
           coalesce(sum(discount) FILTER (month = 5), 0) AS may_discount,
           (count(*) FILTER (month IN (6, 7)) > 0)::INT AS bought_later,
           coalesce(sum(coalesce(margin, 0) - coalesce(discount, 0)) FILTER (month IN (5, 6, 7)), 0) AS profit
    FROM participants LEFT JOIN placed USING (customer_id)
    GROUP BY customer_id, segment, coupon_type, coupon_value, probability
)"""

RETEST_STUDY = f"""
WITH {PARTICIPANT_OUTCOMES},
scoped AS (
    SELECT 'all' AS scope, * REPLACE (NULL::VARCHAR AS segment) FROM participant_outcomes
    UNION ALL SELECT 'segment', * FROM participant_outcomes
),
observed AS (
    SELECT *, unnest(['frequency_up', 'gmv', 'bought_later', 'profit']) AS metric,
           unnest([frequency_up, gmv, bought_later, profit])::DOUBLE AS value
    FROM scoped
),
centred AS (
    SELECT *, sum(weight * value) OVER side / sum(weight) OVER side AS centre
    FROM observed WINDOW side AS (PARTITION BY scope, segment, coupon_type, coupon_value, metric)
),
sides AS (
    SELECT scope, segment, coupon_type, coupon_value, metric, is_control, count(*) AS customers, max(centre) AS mean,
           sum(pow(weight * (value - centre), 2)) / pow(sum(weight), 2) AS variance
    FROM centred GROUP BY ALL
)
SELECT own.scope, own.segment, own.coupon_type, own.coupon_value, own.metric, own.customers,
       coalesce(controls.customers, 0) AS control_customers, own.mean AS test, controls.mean AS control,
       own.mean - controls.mean AS diff, sqrt(own.variance + controls.variance) AS std_error
FROM sides AS own LEFT JOIN sides AS controls
    ON controls.is_control AND own.scope = controls.scope AND own.metric = controls.metric
    AND own.segment IS NOT DISTINCT FROM controls.segment
WHERE NOT own.is_control
"""
