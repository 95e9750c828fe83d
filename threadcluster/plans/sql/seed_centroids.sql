-- The stratified draw of three points per x, numbered by x then draw rank.
WITH drawn AS (
    SELECT id, x, y, row_number() OVER (PARTITION BY x ORDER BY md5('42:' || CAST(id AS VARCHAR)), id) AS sample_rank
    FROM question_points
    QUALIFY sample_rank <= 3
)
SELECT CAST(row_number() OVER (ORDER BY x, sample_rank) - 1 AS INTEGER) AS cluster_id, x AS cx, y AS cy
FROM drawn
