-- One Lloyd step from set 3: every centroid, empty ones unchanged.
WITH assigned AS (
    SELECT p.id, p.x, p.y, c.cluster_id,
           (p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy) AS dist
    FROM question_points p, (SELECT DISTINCT cluster_id, cx, cy FROM centroid_sets WHERE set_id = 3) c
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY dist, c.cluster_id) = 1
), means AS (
    SELECT cluster_id, count(*) AS n, sum(x) // count(*) AS mx, sum(y) // count(*) AS my
    FROM assigned GROUP BY cluster_id
)
SELECT CAST(c.cluster_id AS INTEGER) AS cluster_id, coalesce(m.n, 0) AS n,
       CAST(coalesce(m.mx, c.cx) AS BIGINT) AS cx, CAST(coalesce(m.my, c.cy) AS BIGINT) AS cy
FROM (SELECT DISTINCT cluster_id, cx, cy FROM centroid_sets WHERE set_id = 3) c
LEFT JOIN means m USING (cluster_id)
ORDER BY cluster_id
