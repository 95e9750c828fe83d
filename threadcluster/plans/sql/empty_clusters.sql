-- Centroids of every saved set that no point is nearest to.
WITH c AS (SELECT DISTINCT set_id, cluster_id, cx, cy FROM centroid_sets),
used AS (
    SELECT DISTINCT c.set_id, c.cluster_id
    FROM question_points p JOIN c ON true
    QUALIFY row_number() OVER (PARTITION BY c.set_id, p.id
                               ORDER BY (p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy), c.cluster_id) = 1
)
SELECT CAST(c.set_id AS INTEGER) AS set_id, CAST(c.cluster_id AS INTEGER) AS cluster_id, c.cx, c.cy
FROM c ANTI JOIN used USING (set_id, cluster_id)
