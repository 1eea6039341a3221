"""SQL equivalents of the last-price baseline jobs."""

from bandcast.plans.shared_sql import (
    CUTOFF,
    TABLES,
    calibrated,
    choice,
    iou,
    repaired,
    snapshot,
    with_last_prices_sql,
)
from bandcast.schema import LAST_PRICES

LAST_PRICE_SNAPSHOT = f"{TABLES} SELECT * FROM {snapshot('usable')}"

SNAPSHOT_REFRESH = f"""{TABLES}
SELECT *,
       CASE WHEN product_id NOT IN (SELECT product_id FROM usable_early) THEN 'inserted'
            WHEN dt < {CUTOFF} THEN 'unchanged'
            ELSE 'updated' END AS change_kind
FROM {snapshot("(SELECT * FROM usable WHERE dt IS NOT NULL)")}"""

COLD_START_PRICES = f"""{TABLES}
SELECT line_no, product_id, price_p05_last, price_p95_last, is_cold_start
FROM {with_last_prices_sql("scoring", "usable")}"""

LAST_PRICE_BACKTEST = f"""{TABLES}
SELECT CASE WHEN is_cold_start THEN 'cold' ELSE 'known' END AS cohort, count(*) AS n_rows,
       count({iou(*LAST_PRICES)}) AS n_scored, avg({iou(*LAST_PRICES)}) AS mean_iou
FROM {with_last_prices_sql("validation", "usable_early")} GROUP BY ALL"""

LAST_PRICE_FORECAST = f"""{TABLES},
held_out AS (
    SELECT *, 0 AS everything
    FROM {repaired(with_last_prices_sql("validation", "usable_early"), *LAST_PRICES)}),
chosen AS (
    SELECT coalesce(max(shift_pct), 0) AS shift_pct, coalesce(max(width_pct), 100) AS width_pct
    FROM {choice("held_out", "everything")}),
predicted AS {repaired(with_last_prices_sql("scoring", "usable"), *LAST_PRICES)}
SELECT row_number() OVER (ORDER BY line_no) - 1 AS row_id, bottom AS price_p05, top AS price_p95
FROM {calibrated("predicted, chosen")}"""


def _backtest_sql(cutoff: str) -> str:
    test_rows = f"(SELECT * FROM history WHERE dt >= {cutoff} AND dt < {cutoff} + 14)"
    return f"""
        SELECT {cutoff} AS cutoff_dt, count(*) AS n_rows, count(*) FILTER (is_cold_start) AS n_cold,
               count({iou(*LAST_PRICES)}) AS n_scored, avg({iou(*LAST_PRICES)}) AS mean_iou
        FROM {with_last_prices_sql(test_rows, f"(SELECT * FROM usable WHERE dt < {cutoff})")}"""


ROLLING_ORIGIN_BACKTEST = TABLES + " UNION ALL ".join(
    _backtest_sql(f"({CUTOFF} + {14 * step})") for step in range(-4, 5)
)
