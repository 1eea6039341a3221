"""Reference SQL for the panel jobs."""

from bandcast.plans.shared_sql import CUTOFF, SERIES_WINDOW, TABLES

_SPLIT_STATISTICS = """
    count(*) AS n_rows, count(DISTINCT product_id) AS n_products,
    min(dt) AS first_dt, max(dt) AS last_dt FROM price_history"""

TEMPORAL_SPLIT = f"""
SELECT 'fit' AS split_name, {_SPLIT_STATISTICS} WHERE dt < {CUTOFF}
UNION ALL SELECT 'validation', {_SPLIT_STATISTICS} WHERE dt >= {CUTOFF}
UNION ALL SELECT 'undated', {_SPLIT_STATISTICS} WHERE dt IS NULL"""

CLEAN_PRICE_BANDS = f"""{TABLES}
SELECT line_no, product_id, dt, price_p05, price_p95,
       CASE WHEN price_p05 IS NULL OR price_p95 IS NULL THEN 'missing'
            WHEN price_p05 <= 0 THEN 'nonpositive'
            WHEN price_p05 > price_p95 THEN 'crossed'
            ELSE 'ok' END AS verdict
FROM history"""

ORDERED_PANEL = f"""{TABLES}
SELECT line_no,
       row_number() OVER (ORDER BY product_id::VARCHAR, dt NULLS LAST, line_no) - 1
           AS panel_position,
       row_number() OVER ({SERIES_WINDOW}) - 1 AS series_position,
       product_id::VARCHAR AS product_id, dt, price_p05, price_p95
FROM history"""

PANEL_KEY_AUDIT = f"""{TABLES},
days AS (
    SELECT product_id, dt, count(*) AS n, count(DISTINCT (price_p05, price_p95)) AS n_pairs,
           dt - lag(dt) OVER (PARTITION BY product_id ORDER BY dt) - 1 AS gap
    FROM history WHERE dt IS NOT NULL GROUP BY product_id, dt),
by_day AS (
    SELECT product_id, count(*) FILTER (n > 1) AS repeated, count(*) FILTER (n_pairs > 1) AS clash,
           sum(gap)::BIGINT AS missing, max(gap) AS longest
    FROM days GROUP BY ALL),
arrivals AS (
    SELECT *, dt < max(dt) OVER (PARTITION BY product_id ORDER BY line_no) AS late FROM history)
SELECT product_id, count(*) AS n_rows, count(*) - count(dt) AS n_undated,
       count(DISTINCT dt) AS n_days, coalesce(max(repeated), 0) AS n_repeated_days,
       coalesce(max(clash), 0) AS n_conflicting_days, coalesce(max(missing), 0) AS n_missing_days,
       coalesce(max(longest), 0) AS longest_gap, count(*) FILTER (late) AS n_late_rows,
       count(DISTINCT third_category_id) AS n_categories
FROM arrivals LEFT JOIN by_day USING (product_id) GROUP BY product_id"""

RARE_PRODUCTS = """
SELECT product_id, count(*) AS n_rows, (count(*) <= 5)::INT AS is_rare_product,
       min(dt) AS first_dt, max(dt) AS last_dt
FROM price_history GROUP BY product_id"""

SCORING_ROW_IDS = """
SELECT row_number() OVER (ORDER BY line_no) - 1 AS row_id, line_no, product_id, dt
FROM scoring_rows"""
