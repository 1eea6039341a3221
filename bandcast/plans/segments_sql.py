"""Reference SQL for the exact silhouette score."""

from bandcast.ml.segments import PRODUCT_PROFILE
from bandcast.plans.shared_sql import TABLES, format_each
from bandcast.schema import PRICES

_STATISTICS = format_each(
    """round(avg({0}), 12) AS {0}_mean, round(coalesce(stddev_samp({0}), 0), 12) AS {0}_std""",
    (*PRICES, "price_width"),
)
_STANDARDIZED_FEATURES = format_each(
    """CASE WHEN min({0}) OVER () = max({0}) OVER () THEN 0
            ELSE ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER () END""",
    PRODUCT_PROFILE,
)

GROUP_SILHOUETTE = f"""{TABLES},
products AS (
    SELECT product_id, coalesce(min(management_group_id), 0) AS own, count(*) AS n, {_STATISTICS}
    FROM (SELECT *, price_p95 - price_p05 AS price_width FROM ordered) GROUP BY product_id),
points AS (
    SELECT DISTINCT ON (product_id) product_id, own, n, [{_STANDARDIZED_FEATURES}] AS point
    FROM products JOIN ordered USING (product_id)),
distances AS (
    SELECT p.product_id, p.own, p.n, q.own AS other, sum(q.n) AS size,
           sum(q.n * list_distance(p.point, q.point)) AS total
    FROM points p, points q GROUP BY 1, 2, 3, 4),
sides AS (
    SELECT product_id, own, n, max(total / nullif(size - 1, 0)) FILTER (own = other) AS a,
           min(total / size) FILTER (own <> other) AS b
    FROM distances GROUP BY ALL)
SELECT own AS management_group_id, sum(n)::BIGINT AS n_rows,
       sum(n * coalesce((b - a) / nullif(greatest(a, b), 0), 0)) FILTER (b IS NOT NULL) / sum(n)
           AS silhouette
FROM sides GROUP BY own"""
