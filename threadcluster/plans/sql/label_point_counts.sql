-- Points per label index 0 to 14, zero counts included, and whether each
-- label can give three seeds.
WITH labels AS (
    SELECT unnest(['JavaScript', 'Java', 'PHP', 'Python', 'C#', 'C++', 'Ruby', 'CSS', 'Objective-C', 'Perl', 'Scala', 'Haskell', 'MATLAB', 'Clojure', 'Groovy']) AS label, unnest(range(15)) AS idx
)
SELECT l.label, CAST(l.idx * 50000 AS BIGINT) AS x, count(p.id) AS n_points, count(p.id) >= 3 AS enough
FROM labels l LEFT JOIN question_points p ON p.x = l.idx * 50000
GROUP BY l.label, l.idx
