"""SQL equivalents of the coverage jobs."""

from bandcast.plans.shared_sql import TABLES

_PRODUCTS_CTE = f"""{TABLES},
products AS (
    SELECT product_id, h.product_id IS NOT NULL AS known, s.product_id IS NOT NULL AS scored
    FROM (SELECT DISTINCT product_id FROM positive) h
    FULL JOIN (SELECT DISTINCT product_id FROM scoring) s USING (product_id))"""

PRODUCT_MEMBERSHIP = f"""{_PRODUCTS_CTE}
SELECT product_id,
       CASE WHEN known AND scored THEN 'both' WHEN known THEN 'history_only'
            ELSE 'scoring_only' END AS membership
FROM products"""

COVERAGE_REPORT = f"""{_PRODUCTS_CTE}
SELECT count(*) FILTER (known) AS n_history, count(*) FILTER (scored) AS n_scoring,
       count(*) FILTER (known AND scored) AS n_common,
       count(*) FILTER (NOT scored) AS n_history_only, count(*) FILTER (NOT known) AS n_new,
       100 * n_common / nullif(n_scoring, 0) AS common_pct,
       100 * n_new / nullif(n_scoring, 0) AS new_pct
FROM products"""

NEW_PRODUCT_FLAGS = f"""{_PRODUCTS_CTE}
SELECT line_no, product_id, dt, NOT known AS is_new_product
FROM scoring JOIN products USING (product_id)"""

_STORE_STATISTICS = """
    count(n_stores) AS n_values, avg(n_stores) AS stores_mean, stddev_samp(n_stores) AS stores_std,
    min(n_stores) AS stores_min, quantile_cont(n_stores, 0.25) AS stores_q25,
    quantile_cont(n_stores, 0.5) AS stores_q50, quantile_cont(n_stores, 0.75) AS stores_q75,
    max(n_stores) AS stores_max"""

STORE_COVERAGE_COHORTS = f"""{TABLES}
SELECT 'history' AS cohort, {_STORE_STATISTICS} FROM positive
UNION ALL
SELECT 'new', {_STORE_STATISTICS} FROM scoring ANTI JOIN positive USING (product_id)"""
