"""SQL equivalent of scoring with a saved tree ensemble."""

from bandcast.plans.shared_sql import (
    TABLES,
    cyclical_features_sql,
    format_each,
    with_last_prices_sql,
)
from bandcast.schema import COVARIATES, PRICES

_INPUTS = ("price_p05_lag1", "price_p95_lag1", "dow_sin", "dow_cos", *COVARIATES)
_TESTED = "CASE n.feature " + format_each("WHEN '{0}' THEN {0}", _INPUTS, " ") + " END"

STORED_MODEL_BANDS = f"""{TABLES},
inputs AS (
    SELECT *, {format_each("{0}_last AS {0}_lag1", PRICES)}, {cyclical_features_sql(dow="isodow(dt) - 1")}
    FROM {with_last_prices_sql("scoring", "usable")}),
reached AS (
    WITH RECURSIVE walk AS (
        SELECT line_no, node_id FROM inputs, tree_nodes WHERE is_root
        UNION ALL
        SELECT line_no,
               CASE WHEN {_TESTED} <= threshold OR ({_TESTED} IS NULL AND missing_left)
                    THEN left_id ELSE right_id END
        FROM walk JOIN tree_nodes n USING (node_id) JOIN inputs USING (line_no)
        WHERE n.feature IS NOT NULL)
    SELECT line_no, bound_name, leaf_value
    FROM walk JOIN tree_nodes USING (node_id) WHERE feature IS NULL)
SELECT line_no, product_id,
       coalesce(sum(leaf_value) FILTER (bound_name = 'price_p05'), 0) AS raw_p05,
       coalesce(sum(leaf_value) FILTER (bound_name = 'price_p95'), 0) AS raw_p95
FROM inputs LEFT JOIN reached USING (line_no) GROUP BY line_no, product_id"""
