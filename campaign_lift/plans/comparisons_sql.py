"""DuckDB reference queries for the comparison jobs."""

from campaign_lift.plans.dataset_sql import ARM_MOMENTS, OUTCOMES, PANEL

_SCOPE = (
    "CASE WHEN grouping(segment) = 1 THEN 'all' ELSE 'segment' END AS scope, segment"
)

_GROWTH = """
       100 * (test_post - test_pre)::DOUBLE / nullif(test_pre, 0) AS test_growth_pct,
       100 * (control_post - control_pre)::DOUBLE / nullif(control_pre, 0) AS control_growth_pct,
       test_growth_pct - control_growth_pct AS gap_pp"""

_BY_PERIOD = f"""{PANEL},
by_period AS (
    SELECT arm, lifecycle, unnest(['pre', 'post']) AS period,
           unnest([pre_orders, post_orders]) AS placed, unnest([pre_gmv, post_gmv]) AS spent
    FROM panel
)"""

FREQUENCY_LIFT = f"""
WITH {PANEL}
SELECT population,
       count(*) FILTER (arm = 'test') AS test_customers,
       count(*) FILTER (arm = 'control') AS control_customers,
       count(*) FILTER (arm = 'test' AND frequency_up = 1) AS test_up,
       count(*) FILTER (arm = 'control' AND frequency_up = 1) AS control_up,
       test_up / nullif(test_customers, 0) AS test_share,
       control_up / nullif(control_customers, 0) AS control_share,
       100 * (test_share - control_share) AS lift_pp
FROM (VALUES ('assigned', 0), ('pre_buyers', 1)) AS populations(population, least_orders)
LEFT JOIN panel ON pre_orders >= least_orders
GROUP BY population
"""

FREQUENCY_CHANGE = f"""
WITH {PANEL}
SELECT customer_id, arm, pre_orders, post_orders, order_change AS delta,
       CASE sign(order_change) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'flat' END AS direction
FROM panel
"""

PURCHASE_FREQUENCY = f"""
WITH {_BY_PERIOD}
SELECT arm, period, placed AS orders, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY arm, period) AS customer_share
FROM by_period GROUP BY arm, period, placed
"""

FREQUENCY_MIGRATION = f"""
WITH {PANEL},
banded AS (SELECT *, least(pre_orders, 5)::INT AS pre_band, least(post_orders, 5)::INT AS post_band FROM panel)
SELECT arm, pre_band, post_band, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY arm, pre_band) AS row_share,
       sum(gmv_change)::DECIMAL(28, 2) AS gmv_change
FROM banded GROUP BY arm, pre_band, post_band
"""

ORDER_GROWTH = f"""
WITH {PANEL}
SELECT {_SCOPE},
       coalesce(sum(pre_orders) FILTER (arm = 'test'), 0)::BIGINT AS test_pre,
       coalesce(sum(post_orders) FILTER (arm = 'test'), 0)::BIGINT AS test_post,
       coalesce(sum(pre_orders) FILTER (arm = 'control'), 0)::BIGINT AS control_pre,
       coalesce(sum(post_orders) FILTER (arm = 'control'), 0)::BIGINT AS control_post, {_GROWTH}
FROM panel GROUP BY ROLLUP (segment)
"""

CHANNEL_GROWTH = f"""
WITH {PANEL},
named_channels AS (
    SELECT arm, period, list_distinct(list(nullif(lower(trim(channel)), ''))) AS names
    FROM arm_orders JOIN purchases USING (order_id, customer_id, order_ts, amount)
    WHERE period IN ('pre', 'post')
    GROUP BY order_id, customer_id, order_ts, amount, arm, period
)
SELECT CASE WHEN len(names) = 1 THEN names[1] END AS channel,
       count(*) FILTER (arm = 'test' AND period = 'pre') AS test_pre,
       count(*) FILTER (arm = 'test' AND period = 'post') AS test_post,
       count(*) FILTER (arm = 'control' AND period = 'pre') AS control_pre,
       count(*) FILTER (arm = 'control' AND period = 'post') AS control_post, {_GROWTH}
FROM named_channels GROUP BY channel
"""

GMV_GROWTH = f"""
WITH {PANEL}
SELECT {_SCOPE},
       coalesce(sum(pre_gmv) FILTER (arm = 'test'), 0)::DECIMAL(28, 2) AS test_pre,
       coalesce(sum(post_gmv) FILTER (arm = 'test'), 0)::DECIMAL(28, 2) AS test_post,
       coalesce(sum(pre_gmv) FILTER (arm = 'control'), 0)::DECIMAL(28, 2) AS control_pre,
       coalesce(sum(post_gmv) FILTER (arm = 'control'), 0)::DECIMAL(28, 2) AS control_post, {_GROWTH},
       CASE WHEN count(DISTINCT arm) = 2
            THEN test_post - test_pre::DOUBLE * control_post / nullif(control_pre, 0) END AS incremental_gmv
FROM panel GROUP BY ROLLUP (segment)
"""

RETENTION_RATE = f"""
WITH {PANEL}
SELECT {_SCOPE},
       count(*) FILTER (arm = 'test' AND pre_orders > 0) AS test_buyers,
       count(*) FILTER (arm = 'control' AND pre_orders > 0) AS control_buyers,
       count(*) FILTER (arm = 'test' AND pre_orders > 0 AND post_orders > 0) AS test_retained,
       count(*) FILTER (arm = 'control' AND pre_orders > 0 AND post_orders > 0) AS control_retained,
       test_retained / nullif(test_buyers, 0) AS test_share,
       control_retained / nullif(control_buyers, 0) AS control_share,
       100 * (test_share - control_share) AS gap_pp
FROM panel GROUP BY ROLLUP (segment)
"""

GMV_BRIDGE = f"""
WITH {PANEL},
parts AS (
    SELECT arm, unnest(['new', 'returned', 'lost', 'frequency', 'ticket']) AS component,
           unnest([
               CASE WHEN post_orders > 0 AND lifecycle = 'never' THEN post_gmv END,
               CASE WHEN post_orders > 0 AND lifecycle = 'lapsed' THEN post_gmv END,
               CASE WHEN post_orders = 0 AND pre_orders > 0 THEN -pre_gmv END,
               CASE WHEN post_orders > 0 AND pre_orders > 0 THEN order_change * (pre_gmv / pre_orders) END,
               CASE WHEN post_orders > 0 AND pre_orders > 0
                    THEN post_orders * (post_gmv / post_orders - pre_gmv / pre_orders) END
           ]) AS part
    FROM panel
)
SELECT arm, component, count(part) AS customers, coalesce(sum(part), 0) AS contribution
FROM parts GROUP BY arm, component
"""

AVERAGE_TICKET = f"""
WITH {_BY_PERIOD}
SELECT arm, period, count(*) FILTER (placed > 0) AS buyers, sum(placed)::BIGINT AS orders,
       sum(spent)::DECIMAL(28, 2) AS gmv, gmv / nullif(orders, 0) AS pooled_ticket,
       avg(spent / nullif(placed, 0)) AS mean_buyer_ticket
FROM by_period GROUP BY arm, period
"""

CONSUMPTION_PROFILE = f"""
WITH {_BY_PERIOD}
SELECT coalesce(lifecycle, 'all') AS scope, arm, period, count(*) AS customers,
       count(*) FILTER (placed > 0) AS buyers, sum(placed)::BIGINT AS orders, sum(spent)::DECIMAL(28, 2) AS gmv,
       orders / customers AS orders_per_customer, gmv / customers AS gmv_per_customer,
       orders / nullif(buyers, 0) AS orders_per_buyer, gmv / nullif(buyers, 0) AS gmv_per_buyer
FROM by_period GROUP BY arm, period, ROLLUP (lifecycle)
"""

LIFECYCLE_SEGMENTS = f"WITH {PANEL} SELECT customer_id, arm, lifecycle FROM panel"

COMPARE_ARMS = f"""
WITH {OUTCOMES}
SELECT metric, test, control, diff, rel_diff
FROM (SELECT metric, {ARM_MOMENTS} FROM metrics LEFT JOIN outcomes USING (metric) GROUP BY metric)
"""

LIFECYCLE_COMPARISON = f"""
WITH {OUTCOMES}
SELECT lifecycle, metric, test_customers, control_customers, test, control, diff, rel_diff
FROM (SELECT lifecycle, metric, {ARM_MOMENTS} FROM outcomes GROUP BY lifecycle, metric)
"""
