"""SQL equivalents of the feature jobs."""

from bandcast.operators.encoding import code_column
from bandcast.plans.shared_sql import (
    SERIES_WINDOW,
    TABLES,
    cyclical_features_sql,
    format_each,
    unpivot_levels_sql,
    with_last_prices_sql,
)
from bandcast.schema import COVARIATES, HIERARCHY_LEVELS, PRICES

_LAGS = format_each(f"lag({{0}}) OVER ({SERIES_WINDOW}) AS {{0}}_lag1", PRICES)
_TRAILING_WINDOW = f"{SERIES_WINDOW} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING"
_TRAILING_MEANS = format_each(
    f"avg({{0}}) OVER ({_TRAILING_WINDOW}) AS {{0}}_7d", PRICES
)
_CONTEXT_FEATURES = f"{', '.join(COVARIATES)}, {cyclical_features_sql(dow='isodow(dt) - 1', month='month(dt)')}"
_MEDIANS = """
    count(*) AS n_rows, median(price_p05) AS median_p05, median(price_p95) AS median_p95,
    median(price_p95 - price_p05) AS median_width"""


def _vocabulary_cte(fit_table: str) -> str:
    return f"""vocabulary AS (
        SELECT level_name, id_text,
               (row_number() OVER (PARTITION BY level_name ORDER BY id_text) - 1)::INT
                   AS category_code,
               count(*) AS n_rows
        FROM {unpivot_levels_sql(fit_table)} GROUP BY level_name, id_text)"""


def _code_lookup_sql(level: str) -> str:
    return f"""(
        SELECT category_code FROM vocabulary
        WHERE level_name = '{level}' AND id_text = coalesce({level}::VARCHAR, 'nan'))"""


_CATEGORY_CODES = ", ".join(
    f"coalesce({_code_lookup_sql(level)}, 0) AS {code_column(level)}"
    for level in HIERARCHY_LEVELS
)


def _inference_features_sql(input_table: str, fit_table: str, labels: str) -> str:
    return f"""{TABLES}, {_vocabulary_cte(fit_table)},
    widths AS (
        SELECT third_category_id, median(price_p95 - price_p05) AS own_width
        FROM usable_early GROUP BY ALL),
    overall AS (SELECT median(price_p95 - price_p05) AS usual_width FROM usable_early)
    SELECT line_no, product_id::VARCHAR AS product_id, dt, {labels}
           {format_each("{0}_last AS {0}_lag1", PRICES)}, {format_each("{0}_last AS {0}_7d", PRICES)},
           coalesce(own_width, usual_width) AS category_median_width,
           usual_width / nullif((price_p05_last + price_p95_last) / 2 + 1e-6, 0) AS rel_price_range,
           {_CONTEXT_FEATURES}, 0 AS is_anomaly, 0 AS is_rare_product, {_CATEGORY_CODES}
    FROM {with_last_prices_sql(input_table, fit_table)} LEFT JOIN widths USING (third_category_id), overall"""


# The anomaly flag is omitted because its random forest model can't be expressed in SQL.
TRAINING_FEATURES_WITHOUT_ANOMALY_FLAG = f"""{TABLES}, {_vocabulary_cte("usable")}
SELECT line_no, product_id::VARCHAR AS product_id, dt, price_p05, price_p95, {_LAGS}, {_TRAILING_MEANS},
       CASE WHEN third_category_id IS NOT NULL
            THEN median(price_p95 - price_p05) OVER (PARTITION BY third_category_id)
            END AS category_median_width,
       (price_p95 - price_p05) / nullif((price_p05 + price_p95) / 2 + 1e-6, 0) AS rel_price_range,
       {_CONTEXT_FEATURES}, (count(*) OVER (PARTITION BY product_id) <= 5)::INT AS is_rare_product, {_CATEGORY_CODES}
FROM history QUALIFY price_p05_lag1 + price_p95_lag1 IS NOT NULL"""

SCORING_FEATURES = _inference_features_sql("scoring", "usable", labels="")

VALIDATION_FEATURES = _inference_features_sql(
    "validation", "usable_early", "price_p05, price_p95,"
)

LAG_FEATURES = (
    f"{TABLES} SELECT line_no, product_id, dt, {_LAGS}, {_TRAILING_MEANS} FROM history"
)

CALENDAR_FEATURES = f"""
SELECT * EXCLUDE (calendar_differs),
       {cyclical_features_sql(dow="dow", day_of_month="day_of_month", week_of_year="week_of_year", month="month")},
       calendar_differs
FROM (
    SELECT line_no, dt, (isodow(dt) - 1)::INT AS dow, day(dt)::INT AS day_of_month, week_of_year,
           month(dt)::INT AS month,
           h.dow IS DISTINCT FROM isodow(dt) - 1 OR h.day_of_month IS DISTINCT FROM day(dt)
               OR h.month IS DISTINCT FROM month(dt) AS calendar_differs
    FROM price_history h)"""

BAND_GEOMETRY = f"""{TABLES}
SELECT line_no, third_category_id, (price_p05 + price_p95) / 2 AS price_mid,
       price_p95 - price_p05 AS price_range,
       price_range / nullif(price_mid + 1e-6, 0) AS rel_price_range,
       CASE WHEN third_category_id IS NOT NULL
            THEN median(price_p95 - price_p05) OVER (PARTITION BY third_category_id)
            END AS category_median_width
FROM history"""

CATEGORY_WIDTH_TABLE = f"""{TABLES}
SELECT third_category_id, count(price_p95 - price_p05) AS n_widths,
       median(price_p95 - price_p05) AS category_median_width
FROM usable_early WHERE third_category_id IS NOT NULL GROUP BY ALL"""

GLOBAL_MEDIANS = f"""{TABLES}
SELECT 'all' AS scope_name, {_MEDIANS} FROM usable
UNION ALL SELECT 'fit', {_MEDIANS} FROM usable_early"""

CATEGORY_VOCABULARY = f"{TABLES}, {_vocabulary_cte('usable')} SELECT * FROM vocabulary"

ENCODE_SCORING_CATEGORIES = f"""{TABLES}, {_vocabulary_cte("usable")}
SELECT line_no, {_CATEGORY_CODES},
       {" + ".join(f"({_code_lookup_sql(level)} IS NULL)::INT" for level in HIERARCHY_LEVELS)} AS n_unseen
FROM scoring"""

UNSEEN_CATEGORIES = f"""{TABLES}, {_vocabulary_cte("usable")}
SELECT level_name, id_text, count(*) AS n_rows, count(DISTINCT product_id) AS n_products
FROM {unpivot_levels_sql("scoring")} ANTI JOIN vocabulary USING (level_name, id_text) GROUP BY ALL"""
