-- Exact median score per non-empty cluster of set 3; even counts take (a + b) div 2.
WITH assigned AS (
    SELECT p.id, p.x, p.y, c.cluster_id,
           (p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy) AS dist
    FROM question_points p, (SELECT DISTINCT cluster_id, cx, cy FROM centroid_sets WHERE set_id = 3) c
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY dist, c.cluster_id) = 1
), ranked AS (
    SELECT cluster_id, y, row_number() OVER (PARTITION BY cluster_id ORDER BY y) AS r,
           count(*) OVER (PARTITION BY cluster_id) AS n
    FROM assigned
), medians AS (
    SELECT cluster_id,
           (sum(y) FILTER (WHERE r = (n + 1) // 2) + sum(y) FILTER (WHERE r = n // 2 + 1)) // 2 AS median_score
    FROM ranked GROUP BY cluster_id
)
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, CAST(median_score AS BIGINT) AS median_score FROM medians
