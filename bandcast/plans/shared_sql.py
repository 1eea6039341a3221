"""Shared DuckDB SQL fragments for the jobs' reference queries.

The queries are deliberately naive: they define the expected results and are not meant to scale.
"""

from bandcast.schema import (
    CALENDAR_PERIODS,
    COVARIATES,
    HIERARCHY_LEVELS,
    PRICES,
    STORE_COUNT,
    WEATHER,
)

CUTOFF = "DATE '2024-05-09'"
SERIES_WINDOW = "PARTITION BY product_id ORDER BY dt NULLS LAST, line_no"
ORDER_BY_LATEST = "ORDER BY dt DESC NULLS FIRST, line_no DESC"


def format_each(template: str, names: tuple[str, ...], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def finite_or_null_sql(*columns: str) -> str:
    return format_each("CASE WHEN isfinite({0}) THEN {0} END AS {0}", columns)


def iou(low: str, high: str) -> str:
    """Build SQL for the IoU of a band with the observed band; null if any bound is null."""
    overlap = (
        f"greatest(0, least(price_p95 + 1e-6, {high} + 1e-6)"
        f" - greatest(price_p05 - 1e-6, {low} - 1e-6))"
    )
    total_width = f"((price_p95 + 1e-6) - (price_p05 - 1e-6)) + (({high} + 1e-6) - ({low} - 1e-6))"
    return (
        f"CASE WHEN {total_width} IS NOT NULL"
        f" THEN {overlap} / greatest({total_width} - {overlap}, 1e-6) END"
    )


def repaired(source: str, low: str, high: str) -> str:
    """Build a subquery that adds the repaired bounds to ``source`` as ``l`` and ``h``."""
    return f"""(
        SELECT *,
               CASE WHEN {low} + {high} IS NOT NULL
                    THEN greatest(least({low}, {high}), 1e-2) END AS l,
               CASE WHEN l IS NOT NULL THEN greatest({high}, l + 1e-2) END AS h
        FROM {source})"""


def calibrated(source: str) -> str:
    """Build a subquery that calibrates each row's ``l`` and ``h`` into ``bottom`` and ``top``."""
    return f"""(
        SELECT *,
               (l + h) / 2 * (1 + shift_pct / 100) AS centre,
               (h - l) * width_pct / 200 AS half,
               CASE WHEN l IS NOT NULL THEN greatest(centre - half, 1e-2) END AS bottom,
               CASE WHEN l IS NOT NULL THEN greatest(centre + half, bottom + 1e-2) END AS top
        FROM {source})"""


def calibration_grid_sql(source: str, group_cols: str) -> str:
    """Build a subquery for each candidate's mean IoU over repaired rows with an observed band."""
    candidates = "range(-5, 6) s(shift_pct), range(60, 141, 2) w(width_pct)"
    return f"""(
        SELECT {group_cols}, shift_pct::INT AS shift_pct, width_pct::INT AS width_pct,
               count(*) AS n_scored, avg({iou("bottom", "top")}) AS mean_iou
        FROM {calibrated(f"{source}, {candidates}")}
        WHERE price_p05 + price_p95 + l IS NOT NULL
        GROUP BY ALL)"""


def choice(source: str, group_cols: str) -> str:
    """Build a subquery for each group's smallest adjustment within tolerance of its best IoU."""
    return f"""(
        SELECT * FROM (
            SELECT *,
                   max(mean_iou) OVER whole AS best_iou,
                   max(mean_iou) FILTER (shift_pct = 0 AND width_pct = 100) OVER whole
                       AS uncalibrated_iou
            FROM {calibration_grid_sql(source, group_cols)} WINDOW whole AS (PARTITION BY {group_cols}))
        WHERE mean_iou >= best_iou - 1e-3
        QUALIFY row_number() OVER (
            PARTITION BY {group_cols}
            ORDER BY abs(shift_pct) + abs(width_pct - 100), round(mean_iou, 12) DESC,
                     shift_pct, width_pct) = 1)"""


def snapshot(usable_history: str) -> str:
    """Build a subquery for the latest usable row of each product."""
    return f"""(
        SELECT product_id, line_no, dt, price_p05 AS price_p05_last, price_p95 AS price_p95_last
        FROM {usable_history} QUALIFY row_number() OVER (PARTITION BY product_id {ORDER_BY_LATEST}) = 1)"""


def with_last_prices_sql(source: str, usable_history: str) -> str:
    """Build a subquery that adds each product's latest usable prices, defaulting to the medians."""
    return f"""(
        SELECT r.*,
               coalesce(s.price_p05_last, (SELECT median(price_p05) FROM {usable_history}))
                   AS price_p05_last,
               coalesce(s.price_p95_last, (SELECT median(price_p95) FROM {usable_history}))
                   AS price_p95_last,
               s.product_id IS NULL AS is_cold_start
        FROM {source} r LEFT JOIN {snapshot(usable_history)} s ON r.product_id = s.product_id)"""


def unpivot_levels_sql(source: str) -> str:
    """Build a subquery that unpivots the hierarchy levels, with numeric and string IDs."""
    level_template = "SELECT *, '{0}' AS level_name, {0} AS level_id FROM " + source
    union_sql = format_each(level_template, HIERARCHY_LEVELS, " UNION ALL ")
    return (
        f"(SELECT *, coalesce(level_id::VARCHAR, 'nan') AS id_text FROM ({union_sql}))"
    )


def cyclical_features_sql(**field_exprs: str) -> str:
    """Build SQL for the sine and cosine encodings of calendar fields, given their expressions."""
    return ", ".join(
        f"{trig_fn}(2 * pi() * ({expr}) / {CALENDAR_PERIODS[name]}) AS {name}_{trig_fn}"
        for name, expr in field_exprs.items()
        for trig_fn in ("sin", "cos")
    )


# Shared CTEs that prefix the queries. DuckDB evaluates only the ones that a query references.
TABLES = f"""
WITH history AS (SELECT * REPLACE ({finite_or_null_sql(*PRICES, STORE_COUNT, *WEATHER)}) FROM price_history),
scoring AS (SELECT * REPLACE ({finite_or_null_sql(STORE_COUNT, *WEATHER)}) FROM scoring_rows),
positive AS (SELECT * FROM history WHERE price_p05 > 0),
ordered AS (SELECT * FROM history WHERE price_p05 <= price_p95),
valid AS (
    SELECT * REPLACE ({format_each("coalesce({0}, 0) AS {0}", (*COVARIATES, *HIERARCHY_LEVELS, *CALENDAR_PERIODS))})
    FROM ordered),
usable AS (SELECT * FROM history QUALIFY lag(price_p05 + price_p95) OVER ({SERIES_WINDOW}) IS NOT NULL),
usable_early AS (SELECT * FROM usable WHERE dt < {CUTOFF}),
validation AS (SELECT * FROM history WHERE dt >= {CUTOFF}),
bands AS (SELECT DISTINCT run_id, line_no, {finite_or_null_sql("pred_p05", "pred_p95")} FROM run_bands),
matches AS (
    SELECT * FROM {repaired("bands", "pred_p05", "pred_p95")} JOIN history USING (line_no)
    WHERE price_p05 + price_p95 + l IS NOT NULL)"""
