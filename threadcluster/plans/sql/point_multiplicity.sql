-- Distinct points with the number of rows sharing them.
SELECT x, y, count(*) AS weight FROM question_points GROUP BY x, y
