"""SQL equivalents of the enrichment jobs."""

from itertools import combinations

from bandcast.operators.enrichment import CONDITIONS, PAIRED_FEATURES
from bandcast.plans.exploration_sql import PRODUCT_STATS
from bandcast.plans.shared_sql import TABLES, cyclical_features_sql, format_each
from bandcast.schema import CALENDAR_PERIODS, HIERARCHY_LEVELS

_WEATHER_TERMS = """
    avg_temperature * avg_humidity AS temp_humidity, avg_temperature ** 2 AS temp_squared,
    avg_humidity ** 2 AS humidity_squared, avg_wind_level ** 2 AS wind_squared"""

WIDTH_TERMS = """
    price_p95 - price_p05 AS width, ln(width + 1e-6) AS log_width,
    avg_temperature ** 2 AS avg_temperature_sq, avg_temperature ** 3 AS avg_temperature_cub,
    avg_temperature * avg_humidity AS temp_humidity_interaction,
    dow::BIGINT * holiday_flag AS dow_holiday_interaction,
    CASE WHEN n_stores > -1 THEN ln(n_stores + 1) END AS n_stores_log,
    1 / nullif(n_stores + 1, 0) AS n_stores_inv, width / nullif(n_stores + 1, 0) AS width_per_store
"""

ENRICH_PRODUCT_CONTEXT = f"""{TABLES}
SELECT coalesce(COLUMNS(*), 0) FROM (
    SELECT line_no, product_id, price_p95 - price_p05 AS price_width,
           {cyclical_features_sql(**{name: name for name in CALENDAR_PERIODS})},
           n_stores * holiday_flag AS stores_holiday, n_stores * activity_flag AS stores_activity,
           {_WEATHER_TERMS}, CASE WHEN precpt > -1 THEN ln(1 + precpt) END AS precpt_log,
           statistics.* EXCLUDE (product_id, n_rows)
    FROM ordered JOIN ({PRODUCT_STATS}) statistics USING (product_id))"""

ENRICH_WIDTH_TERMS = f"{TABLES} SELECT line_no, {WIDTH_TERMS} FROM valid"

ENRICH_INTERACTIONS = f"""{TABLES}
SELECT line_no, (avg_temperature < -1)::INT AS is_cold, (avg_temperature > 1)::INT AS is_hot,
       (precpt > 5e-1)::INT AS is_rainy, (avg_humidity < 3e-1)::INT AS is_dry,
       (avg_wind_level > 7e-1)::INT AS is_windy,
       is_cold * holiday_flag AS cold_holiday, is_hot * activity_flag AS hot_activity,
       is_rainy * holiday_flag AS rainy_holiday, is_windy * activity_flag AS windy_activity,
       avg_temperature ** 2 AS temp_sq, avg_temperature ** 3 AS temp_cub,
       avg_humidity ** 2 AS humidity_sq,
       CASE WHEN n_stores > -1 THEN ln(n_stores + 1) * dow END AS log_stores_dow,
       avg_temperature * avg_humidity AS temp_humidity_prod,
       avg_temperature * precpt AS temp_precpt_interaction,
       avg_humidity * avg_wind_level AS humidity_wind_interaction
FROM valid"""

_LEVEL_STATISTICS = """
    avg(price_p05) OVER (PARTITION BY {0}) AS {0}_price_05_mean,
    stddev_samp(price_p05) OVER (PARTITION BY {0}) AS {0}_price_05_std,
    avg(price_p95) OVER (PARTITION BY {0}) AS {0}_price_95_mean,
    stddev_samp(price_p95) OVER (PARTITION BY {0}) AS {0}_price_95_std,
    avg(n_stores) OVER (PARTITION BY {0}) AS {0}_n_stores_mean"""

ENRICH_HIERARCHY = f"{TABLES} SELECT line_no, {format_each(_LEVEL_STATISTICS, HIERARCHY_LEVELS)} FROM valid"

_PAIRWISE_PRODUCTS = ", ".join(
    f"{a} * {b} AS {a}_x_{b}" for a, b in combinations(PAIRED_FEATURES, 2)
)

ENRICH_PAIRWISE_PRODUCTS = f"""{TABLES}
SELECT line_no, {_PAIRWISE_PRODUCTS} FROM (SELECT *, {WIDTH_TERMS} FROM valid)"""

MATCHED_FEATURE_COLUMNS = f"""
SELECT line_no, cold_holiday, hot_activity, rainy_holiday, {format_each("{0}_price_05_mean", HIERARCHY_LEVELS)},
       width_x_n_stores, width_x_avg_temperature, width_x_avg_humidity
FROM ({ENRICH_INTERACTIONS})
JOIN ({ENRICH_HIERARCHY}) USING (line_no)
JOIN ({ENRICH_PAIRWISE_PRODUCTS}) USING (line_no)"""

_Z_SCORE = """
    CASE WHEN min({0}) OVER () = max({0}) OVER () THEN 0
         ELSE ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER () END AS {0}_z"""

IMPUTE_AND_STANDARDIZE = f"""{TABLES},
filled AS (
    SELECT line_no, {format_each("({0} IS NULL)::INT", CONDITIONS, " + ")} AS n_filled,
           {format_each("coalesce({0}, median({0}) OVER ()) AS {0}", CONDITIONS)}
    FROM (SELECT *, {_WEATHER_TERMS} FROM history))
SELECT line_no, {format_each(_Z_SCORE, CONDITIONS)}, n_filled FROM filled"""
