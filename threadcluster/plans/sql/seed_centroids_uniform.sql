-- The uniform draw of 45 points, numbered by draw rank from 0.
SELECT CAST(sample_rank - 1 AS INTEGER) AS cluster_id, x AS cx, y AS cy FROM (
    SELECT x, y, row_number() OVER (ORDER BY md5('42:' || CAST(id AS VARCHAR)), id) AS sample_rank
    FROM question_points
) WHERE sample_rank <= 45
