-- Profile of each non-empty cluster of set 3 in report order.
WITH assigned AS (
    SELECT p.id, p.x, p.y, c.cluster_id,
           (p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy) AS dist
    FROM question_points p, (SELECT DISTINCT cluster_id, cx, cy FROM centroid_sets WHERE set_id = 3) c
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY dist, c.cluster_id) = 1
), labelled AS (
    SELECT cluster_id, y, x // 50000 AS idx, ['JavaScript', 'Java', 'PHP', 'Python', 'C#', 'C++', 'Ruby', 'CSS', 'Objective-C', 'Perl', 'Scala', 'Haskell', 'MATLAB', 'Clojure', 'Groovy'][x // 50000 + 1] AS label FROM assigned
), counts AS (
    SELECT cluster_id, idx, label, count(*) AS n FROM labelled GROUP BY cluster_id, idx, label
), dominant AS (
    SELECT cluster_id, label, n, sum(n) OVER (PARTITION BY cluster_id) AS size FROM counts
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY n DESC, idx) = 1
), ranked AS (
    SELECT cluster_id, y, row_number() OVER (PARTITION BY cluster_id ORDER BY y) AS r,
           count(*) OVER (PARTITION BY cluster_id) AS n
    FROM assigned
), medians AS (
    SELECT cluster_id,
           (sum(y) FILTER (WHERE r = (n + 1) // 2) + sum(y) FILTER (WHERE r = n // 2 + 1)) // 2 AS median_score
    FROM ranked GROUP BY cluster_id
), report AS (
    SELECT CAST(d.cluster_id AS INTEGER) AS cluster_id, d.label, CAST(100.0 * d.n / d.size AS DOUBLE) AS label_pct,
           CAST(d.size AS BIGINT) AS size, CAST(m.median_score AS BIGINT) AS median_score
    FROM dominant d JOIN medians m USING (cluster_id)
)
SELECT * FROM report ORDER BY median_score, cluster_id
