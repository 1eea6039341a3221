"""SQL equivalent of the correlation matrix job."""

from bandcast.plans.diagnostics import NUMERIC_FEATURES
from bandcast.plans.enrichment_sql import WIDTH_TERMS
from bandcast.plans.shared_sql import TABLES, format_each
from bandcast.schema import PRICES

_COLUMNS = (*PRICES, *NUMERIC_FEATURES)

CORRELATION_MATRIX = f"""{TABLES},
features AS (SELECT unnest({list(_COLUMNS)}) AS feature),
cells AS (
    SELECT line_no, unnest({list(_COLUMNS)}) AS feature,
           unnest([{format_each("{0}::DOUBLE", _COLUMNS)}]) AS x
    FROM (SELECT *, {WIDTH_TERMS} FROM valid WHERE n_stores > -1)),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS r
    FROM cells a JOIN cells b USING (line_no) GROUP BY 1, 2)
SELECT feature_a, feature_b, coalesce(n, 0) AS n_rows, r AS correlation
FROM (SELECT * FROM features a(feature_a), features b(feature_b))
LEFT JOIN pairs USING (feature_a, feature_b)"""
