"""DuckDB reference queries for the non-iterative bias jobs."""

from campaign_lift.plans.dataset_sql import ARM_MOMENTS, ASSIGNED, OUTCOMES, PANEL

_STRATUM = "lifecycle, least(pre_orders, 5)::INT AS order_band, floor(pre_gmv / 50)::BIGINT AS gmv_band"

_PAIRS = f"""{OUTCOMES},
ranked AS (
    SELECT customer_id, arm, {_STRATUM},
           row_number() OVER (
               PARTITION BY lifecycle, order_band, gmv_band, arm ORDER BY md5('42:' || customer_id), customer_id
           ) AS pair_rank
    FROM panel
),
paired AS (
    SELECT test.customer_id AS test_id, control.customer_id AS control_id, lifecycle, order_band, gmv_band, pair_rank
    FROM (FROM ranked WHERE arm = 'test') AS test
    JOIN (FROM ranked WHERE arm = 'control') AS control USING (lifecycle, order_band, gmv_band, pair_rank)
),
matched AS (SELECT unnest([test_id, control_id]) AS customer_id FROM paired)"""

BASELINE_BALANCE = f"""
WITH {PANEL},
covariates AS (
    SELECT covariate, arm,
           CASE covariate WHEN 'pre_orders' THEN pre_orders WHEN 'pre_gmv' THEN pre_gmv
                          ELSE (covariate = 'is_' || lifecycle)::INT END AS value
    FROM unnest(['pre_orders', 'pre_gmv', 'is_active', 'is_reactivated', 'is_new', 'is_lapsed', 'is_never'])
        AS names(covariate)
    LEFT JOIN panel ON true
)
SELECT covariate, test, control, diff, smd,
       CASE WHEN test_variance + control_variance = 0 THEN diff <> 0 ELSE abs(smd) > 0.1 END AS imbalanced
FROM (SELECT covariate, {ARM_MOMENTS} FROM covariates GROUP BY covariate)
"""

SAMPLE_RATIO_CHECK = f"""
WITH {ASSIGNED}
SELECT CASE WHEN grouping(segment) = 0 THEN 'segment' WHEN grouping(market) = 0 THEN 'market'
            WHEN grouping(acquisition) = 0 THEN 'acquisition' ELSE 'all' END AS dimension,
       coalesce(segment, market, acquisition) AS slice,
       count(*) FILTER (arm = 'test') AS test_customers, count(*) FILTER (arm = 'control') AS control_customers,
       test_customers / nullif(count(*), 0) AS test_share,
       pow(test_customers - 0.6 * count(*), 2) / nullif(0.24 * count(*), 0) AS chi_square,
       chi_square > 10.828 AS mismatch
FROM assigned LEFT JOIN shoppers USING (customer_id)
GROUP BY GROUPING SETS ((), (segment), (market), (acquisition))
"""

MATCH_ON_HISTORY = f"WITH {_PAIRS} SELECT * FROM paired"

MATCHED_EFFECT = f"""
WITH {_PAIRS}
SELECT metric, test_customers AS pairs,
       test_customers / (SELECT customers FROM arm_sizes WHERE arm = 'test') AS matched_share,
       test, control, diff, rel_diff
FROM (
    SELECT metric, {ARM_MOMENTS}
    FROM metrics LEFT JOIN (FROM outcomes JOIN matched USING (customer_id)) USING (metric) GROUP BY metric
)
"""

MATCHED_BALANCE = f"""
WITH {_PAIRS},
staged AS (
    SELECT 'before' AS stage, * FROM panel UNION ALL SELECT 'after', * FROM panel JOIN matched USING (customer_id)
),
covariates AS (
    SELECT stage, arm, unnest(['pre_orders', 'pre_gmv', 'lookback_orders', 'older_orders']) AS covariate,
           unnest([pre_orders, pre_gmv, lookback_orders, older_orders]) AS value
    FROM unnest(['before', 'after']) AS stages(stage) LEFT JOIN staged USING (stage)
)
SELECT stage, covariate, test, control, smd, test_variance / nullif(control_variance, 0) AS variance_ratio
FROM (SELECT stage, covariate, {ARM_MOMENTS} FROM covariates GROUP BY stage, covariate)
"""

HIDDEN_BIAS_SENSITIVITY = f"""
WITH {_PAIRS},
differences AS (
    SELECT test.metric, test.value - control.value AS difference
    FROM paired JOIN outcomes AS test ON test.customer_id = test_id
    JOIN outcomes AS control ON control.customer_id = control_id AND control.metric = test.metric
),
signed_ranks AS (
    SELECT *, rank() OVER (PARTITION BY metric ORDER BY abs(difference))
              + (count(*) OVER (PARTITION BY metric, abs(difference)) - 1) / 2 AS mean_rank
    FROM differences WHERE difference <> 0
),
gammas AS (SELECT unnest([100, 110, 125, 150, 200, 300]) AS gamma_pct, gamma_pct / (100 + gamma_pct) AS p)
SELECT metric, gamma_pct, count(difference) AS pairs, coalesce(sum(mean_rank) FILTER (difference > 0), 0) AS rank_sum,
       (rank_sum - p * sum(mean_rank)) / sqrt(p * (1 - p) * sum(mean_rank * mean_rank)) AS z, z > 1.644854 AS holds
FROM gammas, metrics LEFT JOIN signed_ranks USING (metric)
WHERE metric IN ('frequency_up', 'post_orders', 'post_gmv') GROUP BY metric, gamma_pct, p
"""

STRATIFIED_EFFECT = f"""
WITH {OUTCOMES},
per_stratum AS (
    SELECT metric, {_STRATUM}, {ARM_MOMENTS}
    FROM outcomes GROUP BY metric, lifecycle, order_band, gmv_band HAVING count(DISTINCT arm) = 2
)
SELECT metric, count(lifecycle) AS strata, coalesce(sum(test_customers), 0)::BIGINT AS test_customers,
       coalesce(sum(control_customers), 0)::BIGINT AS control_customers,
       sum(test * test_customers) / sum(test_customers) AS test,
       sum(control * test_customers) / sum(test_customers) AS control,
       sum(diff * test_customers) / sum(test_customers) AS diff
FROM metrics LEFT JOIN per_stratum USING (metric) GROUP BY metric
"""

NEAREST_HISTORY_MATCH = f"""
WITH {PANEL},
closest AS (
    SELECT test.customer_id AS test_id, control.customer_id AS control_id, control.post_orders,
           40 * abs(test.year_orders - control.year_orders) + abs(test.year_gmv - control.year_gmv) AS distance
    FROM (FROM panel WHERE arm = 'test') AS test
    LEFT JOIN (FROM panel WHERE arm = 'control') AS control USING (lifecycle)
    QUALIFY rank() OVER (PARTITION BY test_id ORDER BY distance) = 1
)
SELECT test_id, min(control_id) AS control_id, min(distance)::DECIMAL(28, 2) AS distance,
       count(control_id) AS tied, avg(post_orders) AS control_post_orders
FROM closest GROUP BY test_id
"""
