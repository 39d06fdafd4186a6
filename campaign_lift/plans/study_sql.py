"""DuckDB reference queries for the study jobs."""

from campaign_lift.plans.dataset_sql import GROWTH_RATES, PANEL

CAMPAIGN_IMPACT_STUDY = f"""
WITH {PANEL},
scoped AS (SELECT unnest(['all', lifecycle]) AS scope, * FROM panel),
per_arm AS (
    SELECT scope, arm, count(*) AS customers, {GROWTH_RATES},
           quantile_cont(post_gmv::DOUBLE / nullif(post_orders, 0), 0.5) AS median_ticket,
           100 * avg((post_orders > 0)::INT) FILTER (pre_orders > 0) AS retention_pct,
           avg(pre_orders) AS mean_pre_orders
    FROM scoped GROUP BY scope, arm
),
figures AS (
    SELECT scope, arm,
           unnest(['customers', 'frequency_up_pct', 'order_growth_pct', 'gmv_growth_pct',
                   'median_ticket', 'retention_pct', 'mean_pre_orders']) AS metric,
           unnest([coalesce(customers, 0), frequency_up_pct, order_growth_pct, gmv_growth_pct,
                   median_ticket, retention_pct, mean_pre_orders]) AS value
    FROM (SELECT scope, unnest(['test', 'control']) AS arm FROM (SELECT scope FROM scoped UNION SELECT 'all'))
    LEFT JOIN per_arm USING (scope, arm)
)
SELECT scope, metric, max(value) FILTER (arm = 'test') AS test, max(value) FILTER (arm = 'control') AS control,
       test - control AS diff
FROM figures GROUP BY scope, metric
"""

CUSTOMER_PANEL = (
    f"WITH {PANEL} SELECT * EXCLUDE (year_orders, year_gmv) FROM panel_counts"
)

SQL_SCORECARD = f"""
WITH {PANEL},
rates AS (
    UNPIVOT (SELECT arm, {GROWTH_RATES} FROM panel GROUP BY arm)
    ON COLUMNS(* EXCLUDE (arm)) INTO NAME metric VALUE value
)
SELECT metric, max(value) FILTER (arm = 'test') AS test, max(value) FILTER (arm = 'control') AS control,
       test - control AS diff, diff / nullif(control, 0) AS rel_diff
FROM unnest(['frequency_up_pct', 'order_growth_pct', 'gmv_growth_pct']) AS names(metric)
LEFT JOIN rates USING (metric)
GROUP BY metric
"""
