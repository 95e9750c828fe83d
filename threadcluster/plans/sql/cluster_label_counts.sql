-- Points per cluster of set 3 and label decoded from x.
WITH assigned AS (
    SELECT p.id, p.x, p.y, c.cluster_id,
           (p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy) AS dist
    FROM question_points p, (SELECT DISTINCT cluster_id, cx, cy FROM centroid_sets WHERE set_id = 3) c
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY dist, c.cluster_id) = 1
), labelled AS (
    SELECT cluster_id, y, x // 50000 AS idx, ['JavaScript', 'Java', 'PHP', 'Python', 'C#', 'C++', 'Ruby', 'CSS', 'Objective-C', 'Perl', 'Scala', 'Haskell', 'MATLAB', 'Clojure', 'Groovy'][x // 50000 + 1] AS label FROM assigned
)
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, label, count(*) AS n FROM labelled GROUP BY cluster_id, label
