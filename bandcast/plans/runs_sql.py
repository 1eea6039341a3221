"""Reference SQL for the jobs that process external forecasting runs."""

from bandcast.plans.shared_sql import (
    CUTOFF,
    TABLES,
    calibrated,
    choice,
    calibration_grid_sql,
    iou,
    repaired,
)
from bandcast.schema import PREDICTED_PRICES

_REPAIRED_BANDS = repaired("bands", *PREDICTED_PRICES)

RUN_SCORES = f"""{TABLES}
SELECT run_id, count(*) AS n_bands, count(*) - count(product_id) AS n_unmatched,
       count({iou(*PREDICTED_PRICES)}) AS n_scored,
       (SELECT count(*) FROM validation
        WHERE line_no NOT IN (SELECT line_no FROM bands WHERE run_id = b.run_id)) AS n_skipped,
       avg({iou(*PREDICTED_PRICES)}) AS mean_iou,
       row_number() OVER (ORDER BY round(mean_iou, 12) DESC NULLS LAST, run_id)::INT AS run_rank
FROM bands b LEFT JOIN history USING (line_no) GROUP BY run_id"""

REPAIR_BANDS = f"""{TABLES}
SELECT run_id, line_no, l AS price_p05, h AS price_p95, pred_p05 > pred_p95 AS was_crossed
FROM {_REPAIRED_BANDS}"""

CALIBRATION_GRID = f"{TABLES} SELECT * FROM {calibration_grid_sql('matches', 'run_id')}"

CALIBRATION_CHOICE = f"""{TABLES}
SELECT run_id, shift_pct, width_pct, mean_iou, best_iou, uncalibrated_iou
FROM {choice("matches", "run_id")}"""

CALIBRATION_BY_GROUP = f"""{TABLES}
SELECT run_id, management_group_id, n_scored, shift_pct, width_pct, mean_iou, uncalibrated_iou
FROM {choice("matches", "run_id, management_group_id")} WHERE management_group_id IS NOT NULL"""

CALIBRATED_BANDS = f"""{TABLES},
assigned AS (
    SELECT b.*, coalesce(shift_pct, 0) AS shift_pct, coalesce(width_pct, 100) AS width_pct
    FROM {_REPAIRED_BANDS} b LEFT JOIN {choice("matches", "run_id")} USING (run_id))
SELECT run_id, line_no, bottom AS price_p05, top AS price_p95, iou
FROM (
    SELECT *, {iou("bottom", "top")} AS iou
    FROM {calibrated("assigned")} LEFT JOIN history USING (line_no))"""

IOU_BY_SEGMENT = f"""{TABLES}
SELECT run_id, third_category_id,
       product_id NOT IN (SELECT product_id FROM history WHERE dt < {CUTOFF}) AS is_new_product,
       count(*) AS n_scored, avg({iou("l", "h")}) AS mean_iou,
       avg(price_p95 - price_p05) AS mean_true_width, avg(h - l) AS mean_pred_width
FROM matches WHERE third_category_id IS NOT NULL GROUP BY 1, 2, 3"""

QUANTILE_LOSS_BY_DAY = f"""{TABLES}
SELECT run_id, dt, count(*) AS n_scored,
       avg(greatest(5e-2 * low_error, -95e-2 * low_error)) AS loss_p05,
       avg(greatest(95e-2 * high_error, -5e-2 * high_error)) AS loss_p95,
       avg((low_error < 0)::INT) AS share_below_p05, avg((high_error < 0)::INT) AS share_below_p95
FROM (SELECT *, price_p05 - pred_p05 AS low_error, price_p95 - pred_p95 AS high_error FROM matches)
WHERE dt IS NOT NULL GROUP BY ALL"""

RUN_SUBMISSIONS = f"""{TABLES}
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY line_no) - 1 AS row_id,
       pred_p05 AS price_p05, pred_p95 AS price_p95
FROM bands"""
