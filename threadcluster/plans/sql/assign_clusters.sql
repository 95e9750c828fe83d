-- Nearest centroid of set 3 for every point, ties to the lowest cluster id.
WITH assigned AS (
    SELECT p.id, p.x, p.y, c.cluster_id,
           (p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy) AS dist
    FROM question_points p, (SELECT DISTINCT cluster_id, cx, cy FROM centroid_sets WHERE set_id = 3) c
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY dist, c.cluster_id) = 1
)
SELECT id, x, y, CAST(cluster_id AS INTEGER) AS cluster_id, CAST(dist AS BIGINT) AS dist FROM assigned
