"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from bandcast.plans.forecast_sql import STORED_MODEL_BANDS
from bandcast.plans.ingest_sql import HISTORY_RECORDS
from bandcast.plans.shared_sql import (
    ORDER_BY_LATEST,
    SERIES_WINDOW,
    TABLES,
    iou,
    repaired,
)

INGESTED_RECORDS = f"""
SELECT line_no, file_name, product_id, dt, price_p05, price_p95, n_stores
FROM ({HISTORY_RECORDS}) JOIN history_csv USING (line_no)"""

LATEST_VERSIONS = f"""{TABLES}
SELECT product_id, dt, line_no, price_p05, price_p95, n_stores, count(*) OVER pair AS n_versions
FROM history WHERE dt IS NOT NULL WINDOW pair AS (PARTITION BY product_id, dt)
QUALIFY line_no = max(line_no) OVER pair"""

RECENT_PRICES = f"""{TABLES}
SELECT product_id, count(*) OVER (PARTITION BY product_id) AS n_rows,
       (n_rows <= 5)::INT AS is_rare_product, dt AS last_dt,
       price_p05 AS price_p05_lag1, price_p95 AS price_p95_lag1,
       avg(price_p05) OVER recent AS price_p05_7d, avg(price_p95) OVER recent AS price_p95_7d
FROM history WHERE dt IS NOT NULL WINDOW recent AS ({SERIES_WINDOW} ROWS 6 PRECEDING)
QUALIFY row_number() OVER (PARTITION BY product_id {ORDER_BY_LATEST}) = 1"""

DAILY_MONITOR = f"""{TABLES}
SELECT dt, count(*) AS n_rows, count(*) FILTER (price_p05 <= 0) AS n_nonpositive,
       count(*) FILTER (price_p05 = price_p95) AS n_zero_width,
       avg(price_p05) FILTER (price_p05 > 0) AS mean_p05,
       avg(price_p95) FILTER (price_p05 > 0) AS mean_p95,
       avg(price_p95 - price_p05) FILTER (price_p05 > 0) AS mean_width
FROM history WHERE dt IS NOT NULL GROUP BY dt"""

DAILY_RUN_IOU = f"""{TABLES}
SELECT run_id, dt, count(*) AS n_scored, avg({iou("l", "h")}) AS mean_iou
FROM matches WHERE dt IS NOT NULL GROUP BY ALL"""

REPAIRED_MODEL_BANDS = f"""
SELECT line_no, product_id, dt, l AS price_p05, h AS price_p95
FROM {repaired(f"({STORED_MODEL_BANDS})", "raw_p05", "raw_p95")}
JOIN scoring_rows USING (line_no, product_id)"""
