-- Three points per x, the least by (md5 of '42:' || id, id).
SELECT id, x, y, CAST(sample_rank AS INTEGER) AS sample_rank FROM (
    SELECT id, x, y, row_number() OVER (PARTITION BY x ORDER BY md5('42:' || CAST(id AS VARCHAR)), id) AS sample_rank
    FROM question_points
) WHERE sample_rank <= 3
