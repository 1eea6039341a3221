"""SQL equivalents of the profiling jobs."""

from bandcast.plans.shared_sql import TABLES, format_each, unpivot_levels_sql
from bandcast.schema import COVARIATES, FLAGS, HISTORY_SCHEMA, PRICES, SCORING_SCHEMA

_UNION_ALL = " UNION ALL "
_MEAN_WIDTH = "avg(price_p95 - price_p05) AS mean_width"
_MEANS = f"avg(price_p05) AS mean_p05, avg(price_p95) AS mean_p95, {_MEAN_WIDTH}"
_INVALID_BAND_COUNTS = """
    count(*) AS n_rows, count(*) FILTER (price_p05 <= 0) AS n_nonpositive_p05,
    count(*) FILTER (price_p95 <= 0) AS n_nonpositive_p95,
    count(*) FILTER (price_p05 = price_p95) AS n_zero_width,
    100 * n_zero_width / nullif(n_rows, 0) AS zero_width_pct"""
_STATISTICS = format_each(
    "avg({0}) AS {0}_mean, stddev_samp({0}) AS {0}_std, min({0}) AS {0}_min, max({0}) AS {0}_max",
    (*PRICES, "price_width"),
)

TABLE_PROFILE = TABLES + _UNION_ALL.join(
    f"""
    SELECT '{table_name}' AS table_name, '{column}' AS column_name, {position} AS column_no,
           count(*) AS n_rows, {len(schema)} AS n_columns, count(*) - count({column}) AS n_missing,
           count(DISTINCT {column}) AS n_distinct, {column not in PRICES} AS in_both
    FROM {cte_name}"""
    for table_name, cte_name, schema in [
        ("price_history", "history", HISTORY_SCHEMA),
        ("scoring_rows", "scoring", SCORING_SCHEMA),
    ]
    for position, column in enumerate(schema.names, start=1)
)

INTERVAL_QUALITY = f"{TABLES} SELECT {_INVALID_BAND_COUNTS} FROM history"

MEANS_BY_FLAG = TABLES + _UNION_ALL.join(f"""
    SELECT '{flag}' AS flag_name, {flag} AS flag_value, count(*) AS n_rows, {_MEANS}
    FROM positive WHERE {flag} IS NOT NULL GROUP BY {flag}""" for flag in FLAGS)

DAILY_MEANS = f"""{TABLES}
SELECT dt, count(*) AS n_rows, {_MEANS} FROM positive WHERE dt IS NOT NULL GROUP BY dt"""

SEASONAL_WIDTH = TABLES + _UNION_ALL.join(
    f"""
    SELECT '{period}' AS period_name, {period} AS period_value, count(*) AS n_rows, {_MEAN_WIDTH}
    FROM positive WHERE {period} IS NOT NULL GROUP BY {period}"""
    for period in ("dow", "month")
)

PRODUCT_STATS = f"""{TABLES}
SELECT product_id, count(*) AS n_rows, {_STATISTICS}
FROM (SELECT *, price_p95 - price_p05 AS price_width FROM ordered) GROUP BY product_id"""

HIERARCHY_STATS = f"""{TABLES}
SELECT level_name, level_id, count(*) AS n_rows, count(DISTINCT product_id) AS n_products,
       avg(price_p05) AS price_05_mean, stddev_samp(price_p05) AS price_05_std,
       avg(price_p95) AS price_95_mean, stddev_samp(price_p95) AS price_95_std,
       avg(n_stores) AS n_stores_mean
FROM {unpivot_levels_sql("ordered")} WHERE level_id IS NOT NULL GROUP BY ALL"""

PRICE_HISTOGRAMS = f"""{TABLES},
measured AS (
    SELECT 'price_p05' AS measure_name, price_p05 AS x, 100 AS k FROM history
    UNION ALL SELECT 'price_p95', price_p95, 100 FROM history
    UNION ALL SELECT 'price_mid', (price_p05 + price_p95) / 2, 100 FROM history
    UNION ALL SELECT 'price_range', price_p95 - price_p05, 100 FROM history
    UNION ALL SELECT 'price_width', price_p95 - price_p05, 50 FROM ordered),
ends AS (
    SELECT measure_name, k, CASE WHEN min(x) = max(x) THEN 5e-1 ELSE 0 END AS pad,
           min(x) - pad AS a, max(x) + pad AS b
    FROM measured WHERE x IS NOT NULL GROUP BY measure_name, k),
counts AS (
    SELECT measure_name, least(floor((x - a) / (b - a) * k), k - 1) AS bin_no, count(*) AS n
    FROM measured JOIN ends USING (measure_name, k) WHERE x IS NOT NULL GROUP BY ALL)
SELECT measure_name, bin_no::INT AS bin_no, a + bin_no * (b - a) / k AS bin_low,
       a + (bin_no + 1) * (b - a) / k AS bin_high, coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(k)) AS bin_no FROM ends)
LEFT JOIN counts USING (measure_name, bin_no)"""

_GRID_BINS = format_each(
    """CASE WHEN min({0}) OVER whole = max({0}) OVER whole THEN 0 ELSE least(99, floor(
        ({0} - min({0}) OVER whole) / (max({0}) OVER whole - min({0}) OVER whole) * 100))
    END::INT AS {0}_bin""",
    ("x", "y"),
)

SCATTER_DENSITY = f"""{TABLES},
points AS (
    SELECT 'temperature_price' AS view_name, avg_temperature AS x, price_p05 AS y FROM valid
    UNION ALL SELECT 'bottom_top', price_p05, price_p95 FROM valid
    UNION ALL SELECT 'stores_width', n_stores, price_p95 - price_p05 FROM valid)
SELECT *, count(*) AS n_rows
FROM (SELECT view_name, {_GRID_BINS} FROM points WINDOW whole AS (PARTITION BY view_name))
GROUP BY ALL"""

PRODUCT_TRACE = f"""{TABLES}
SELECT line_no, product_id, dt, price_p05, lag(price_p05) OVER (ORDER BY line_no) AS price_p05_lag1
FROM positive
WHERE product_id = (SELECT product_id FROM positive ORDER BY line_no LIMIT 1 OFFSET 100)"""

COVARIATE_SHIFT = TABLES + format_each(
    """
    SELECT '{0}' AS column_name, h.* EXCLUDE (low, high), s.*,
           (SELECT count({0}) FROM scoring WHERE low IS NULL OR {0} < low OR {0} > high)
               AS n_outside
    FROM (SELECT count({0}) AS history_count, avg({0}) AS history_mean,
                 stddev_samp({0}) AS history_std, min({0}) AS low, max({0}) AS high FROM history) h,
         (SELECT count({0}) AS scoring_count, avg({0}) AS scoring_mean,
                 stddev_samp({0}) AS scoring_std FROM scoring) s""",
    COVARIATES,
    _UNION_ALL,
)

EXPLORATION_REPORT = f"""{TABLES}
SELECT * FROM
    (SELECT {_INVALID_BAND_COUNTS} FROM history),
    (SELECT count(*) AS n_kept, count(DISTINCT dt) AS n_days,
            count(DISTINCT product_id) AS n_history_products, {_MEAN_WIDTH} FROM positive),
    (SELECT count(DISTINCT product_id) AS n_scoring_products FROM scoring),
    (SELECT count(DISTINCT product_id) AS n_new_products
     FROM scoring ANTI JOIN positive USING (product_id))"""
