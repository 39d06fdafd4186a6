"""DuckDB reference queries for the significance jobs that do not use random sampling."""

from campaign_lift.plans.dataset_sql import (
    ARM_MOMENTS,
    GROWTH_RATES,
    LATEST_CHANGES,
    OUTCOMES,
    PANEL,
)

EFFECT_SIGNIFICANCE = f"""
WITH {OUTCOMES},
tickets AS (
    SELECT arm, sum(post_gmv) / nullif(sum(post_orders), 0) AS ticket, avg(post_orders) AS mean_orders
    FROM panel GROUP BY arm
),
linearized AS (
    SELECT arm, ticket + (post_gmv - ticket * post_orders) / mean_orders AS value
    FROM panel JOIN tickets USING (arm)
),
gaps AS (
    SELECT metric, {ARM_MOMENTS} FROM metrics LEFT JOIN outcomes USING (metric) GROUP BY metric
    UNION ALL
    SELECT 'post_ticket', {ARM_MOMENTS} FROM linearized
)
SELECT metric, diff, std_error, diff - 1.959964 * std_error AS ci_low, diff + 1.959964 * std_error AS ci_high,
       ci_low > 0 OR ci_high < 0 AS significant
FROM gaps
"""

DAILY_CONVERSION_MONITOR = f"""
WITH {PANEL},
first_orders AS (SELECT customer_id, min(day) AS since FROM dated_orders WHERE period = 'post' GROUP BY customer_id),
days AS (SELECT day::DATE AS day FROM range(DATE '2024-01-01', DATE '2024-02-01', INTERVAL 1 DAY) AS days(day)),
strata AS (
    SELECT day, count(*) FILTER (arm = 'test') AS tests, count(*) FILTER (arm = 'control') AS controls,
           avg(coalesce(since <= day, false)::INT) FILTER (arm = 'test') AS of_test,
           avg(coalesce(since <= day, false)::INT) FILTER (arm = 'control') AS of_control
    FROM days, panel LEFT JOIN first_orders USING (customer_id)
    GROUP BY day, lifecycle, least(pre_orders, 5), least(lookback_orders, 5) HAVING tests > 0 AND controls > 0
),
shares AS (
    SELECT day, sum(tests * of_test) / sum(tests) AS test, sum(tests * of_control) / sum(tests) AS control,
           -- The normal quantile that leaves 5% / 31 days in its two tails.
           3.1535631591215103::DOUBLE / sum(tests) * sqrt(
               sum(tests * tests * (of_test * (1 - of_test) / tests + of_control * (1 - of_control) / controls))
           ) AS margin
    FROM days LEFT JOIN strata USING (day) GROUP BY day
)
SELECT day, test, control, test - control AS diff, diff - margin AS ci_low, diff + margin AS ci_high,
       abs(diff) > margin AS decided
FROM shares
"""

VARIANCE_REDUCED_EFFECT = f"""
WITH {PANEL},
observed AS (
    SELECT arm, unnest(['orders', 'gmv']) AS metric,
           unnest([post_orders, post_gmv])::DOUBLE AS y, unnest([year_orders, year_gmv])::DOUBLE AS x
    FROM panel
),
slopes AS (
    SELECT metric, coalesce(covar_samp(x, y) / nullif(var_samp(x), 0), 0) AS theta
    FROM unnest(['orders', 'gmv']) AS names(metric) LEFT JOIN observed USING (metric) GROUP BY metric
),
raw AS (SELECT metric, {ARM_MOMENTS} FROM (SELECT *, y AS value FROM observed) GROUP BY metric),
adjusted AS (
    SELECT metric, {ARM_MOMENTS}
    FROM (SELECT *, y - theta * x AS value FROM observed JOIN slopes USING (metric)) GROUP BY metric
)
SELECT metric, theta, raw.diff AS raw_diff, raw.std_error AS raw_se,
       adjusted.diff AS adjusted_diff, adjusted.std_error AS adjusted_se
FROM slopes LEFT JOIN raw USING (metric) LEFT JOIN adjusted USING (metric)
"""

WINSORIZED_GMV_EFFECT = f"""
WITH {PANEL},
ranked AS (SELECT gmv, count(*) OVER (ORDER BY gmv) AS at_or_below, count(*) OVER () AS spends FROM buyers),
caps AS (
    SELECT cap_permille, min(gmv)::DECIMAL(28, 2) AS cap
    FROM unnest([950, 990, 999, 1000]) AS levels(cap_permille)
    LEFT JOIN ranked ON 1000 * at_or_below >= cap_permille * spends
    GROUP BY cap_permille
),
growth AS (
    SELECT cap_permille, cap, arm, count(*) FILTER (gmv > cap) AS capped,
           sum(least(gmv, cap)) FILTER (period = 'pre') AS pre,
           100 * (coalesce(sum(least(gmv, cap)) FILTER (period = 'post'), 0) - pre) / nullif(pre, 0) AS pct
    FROM caps LEFT JOIN buyers ON cap IS NOT NULL GROUP BY cap_permille, cap, arm
)
SELECT cap_permille, cap, sum(capped)::BIGINT AS capped, max(pct) FILTER (arm = 'test') AS test_growth_pct,
       max(pct) FILTER (arm = 'control') AS control_growth_pct, test_growth_pct - control_growth_pct AS gap_pp
FROM growth GROUP BY cap_permille, cap
"""

TICKET_DISTRIBUTION_TEST = f"""
WITH {PANEL},
curves AS (
    SELECT period, arm,
           abs(count(*) FILTER (arm = 'test') OVER up_to / nullif(count(*) FILTER (arm = 'test') OVER whole, 0)
               - count(*) FILTER (arm = 'control') OVER up_to
                 / nullif(count(*) FILTER (arm = 'control') OVER whole, 0)) AS gap,
           coalesce(lead(ticket_cents) OVER up_to - ticket_cents, 0) / 100 AS step,
           (rank() OVER up_to + count(*) OVER up_to) / 2 AS mid_rank
    FROM buyers
    WINDOW whole AS (PARTITION BY period), up_to AS (PARTITION BY period ORDER BY ticket_cents)
)
SELECT period, count(*) FILTER (arm = 'test') AS test_buyers, count(*) FILTER (arm = 'control') AS control_buyers,
       max(gap) AS ks_distance, sum(gap * step) AS area_distance,
       (sum(mid_rank) FILTER (arm = 'test') - test_buyers * (test_buyers + 1) / 2)
           / nullif(test_buyers * control_buyers, 0) AS superiority,
       ks_distance > 1.358 * sqrt(1 / nullif(test_buyers, 0) + 1 / nullif(control_buyers, 0)) AS differs
FROM unnest(['pre', 'post']) AS periods(period) LEFT JOIN curves USING (period)
GROUP BY period
"""

SUBGROUP_EFFECTS = f"""
WITH {PANEL},
subgroups AS (
    SELECT ['lifecycle+segment+market', 'lifecycle+segment', 'lifecycle+market', 'lifecycle',
            'segment+market', 'segment', 'market', 'all'][1 + grouping(lifecycle, segment, market)] AS grouped_by,
           lifecycle, segment, market,
           count(*) FILTER (arm = 'test') AS test_customers, count(*) FILTER (arm = 'control') AS control_customers,
           avg(frequency_up) FILTER (arm = 'test') AS test, avg(frequency_up) FILTER (arm = 'control') AS control
    FROM panel LEFT JOIN shoppers USING (customer_id)
    GROUP BY CUBE (lifecycle, segment, market) HAVING count(*) > 0
),
effects AS (
    SELECT * EXCLUDE (test, control), test - control AS diff,
           diff / nullif(sqrt(test * (1 - test) / test_customers + control * (1 - control) / control_customers), 0) AS z
    FROM subgroups
),
tests AS (
    -- The normal density is integrated from -z to z by the midpoint rule.
    SELECT *, CASE WHEN least(test_customers, control_customers) >= 30 THEN
        1 - sqrt(2 / pi()) * abs(z) * list_avg([exp(-pow(z * (i + 0.5) / 20000, 2) / 2) FOR i IN range(20000)])
    END AS p
    FROM effects
),
passing AS (SELECT p FROM tests WHERE p IS NOT NULL QUALIFY p <= 0.05 * cume_dist() OVER (ORDER BY p))
SELECT * EXCLUDE (p), p <= (SELECT coalesce(max(p), -1) FROM passing) AS discovery FROM tests
"""

RESTATED_SCORECARD = f"""
WITH {PANEL}, {LATEST_CHANGES},
restated_panel AS (
    SELECT customer_id, arm,
           count(*) FILTER (month = '2023-12') AS pre_orders, count(*) FILTER (month = '2024-01') AS post_orders,
           coalesce(sum(amount) FILTER (month = '2023-12'), 0) AS pre_gmv,
           coalesce(sum(amount) FILTER (month = '2024-01'), 0) AS post_gmv
    FROM assigned
    LEFT JOIN (SELECT *, strftime(order_ts, '%Y-%m') AS month FROM restated_orders) USING (customer_id)
    GROUP BY customer_id, arm
),
rates AS (
    SELECT 'original' AS version, arm, {GROWTH_RATES} FROM panel GROUP BY arm
    UNION ALL
    SELECT 'restated', arm, {GROWTH_RATES} FROM restated_panel GROUP BY arm
)
SELECT arm, metric, max(rate) FILTER (version = 'original') AS original,
       max(rate) FILTER (version = 'restated') AS restated, restated - original AS revision
FROM rates UNPIVOT INCLUDE NULLS (rate FOR metric IN (frequency_up_pct, order_growth_pct, gmv_growth_pct))
GROUP BY arm, metric
"""

SCORECARD_AS_KNOWN = f"""
WITH {PANEL},
arrivals AS (
    SELECT order_id, customer_id, order_ts, amount, period, min(received_ts) AS arrived
    FROM purchases JOIN dated_orders USING (order_id, customer_id, order_ts, amount) GROUP BY ALL
),
waits AS (SELECT customer_id, arm, post_orders AS in_all, unnest([0, 1, 3, 7, 14, 30, 60]) AS days_waited FROM panel),
known AS (
    SELECT waits.*, count(*) FILTER (period = 'pre') AS pre, count(*) FILTER (period = 'post') AS post,
           coalesce(sum(amount) FILTER (period = 'post'), 0) AS gmv
    FROM waits
    LEFT JOIN arrivals ON arrivals.customer_id = waits.customer_id AND arrived < DATE '2024-02-01' + days_waited
    GROUP BY ALL
)
SELECT arm, days_waited, sum(pre)::BIGINT AS pre_orders, sum(post)::BIGINT AS post_orders,
       sum(gmv)::DECIMAL(28, 2) AS post_gmv, 100 * avg((post > pre)::INT) AS frequency_up_pct,
       sum(post) / nullif(sum(in_all), 0) AS complete_share
FROM known GROUP BY arm, days_waited
"""

WINDOW_BACKTEST = f"""
WITH {PANEL},
windows AS (
    SELECT *, coalesce(lookback_start < pre_start AND pre_start < post_start AND post_start < post_end, false) AS valid
    FROM study_windows
),
panels AS (
    SELECT window_id, customer_id, arm,
           count(*) FILTER (order_ts >= lookback_start AND order_ts < pre_start) AS lookback_orders,
           count(*) FILTER (order_ts >= pre_start AND order_ts < post_start) AS pre_orders,
           count(*) FILTER (order_ts >= post_start AND order_ts < post_end) AS post_orders,
           coalesce(sum(amount) FILTER (order_ts >= pre_start AND order_ts < post_start), 0) AS pre_gmv,
           coalesce(sum(amount) FILTER (order_ts >= post_start AND order_ts < post_end), 0) AS post_gmv
    FROM assigned LEFT JOIN clean_orders USING (customer_id) JOIN windows ON valid
    GROUP BY window_id, customer_id, arm
),
rates AS (
    SELECT window_id, arm, {GROWTH_RATES}, 100 * avg((pre_orders > 0 AND lookback_orders > 0)::INT) AS active_pct
    FROM panels GROUP BY window_id, arm
)
SELECT window_id, valid, test.frequency_up_pct - control.frequency_up_pct AS frequency_gap_pp,
       test.order_growth_pct - control.order_growth_pct AS order_growth_gap_pp,
       test.gmv_growth_pct - control.gmv_growth_pct AS gmv_growth_gap_pp,
       test.active_pct - control.active_pct AS active_gap_pp
FROM windows
LEFT JOIN (FROM rates WHERE arm = 'test') AS test USING (window_id)
LEFT JOIN (FROM rates WHERE arm = 'control') AS control USING (window_id)
"""
