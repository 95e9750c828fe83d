-- Truncated integer mean of the points of each non-empty cluster of set 3.
WITH assigned AS (
    SELECT p.id, p.x, p.y, c.cluster_id,
           (p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy) AS dist
    FROM question_points p, (SELECT DISTINCT cluster_id, cx, cy FROM centroid_sets WHERE set_id = 3) c
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY dist, c.cluster_id) = 1
)
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, count(*) AS n,
       CAST(sum(x) // count(*) AS BIGINT) AS mx, CAST(sum(y) // count(*) AS BIGINT) AS my
FROM assigned GROUP BY cluster_id
