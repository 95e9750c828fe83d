-- Question ids on two or more rows: rows, distinct rows, distinct tags.
SELECT id, count(*) AS n_rows,
       count(DISTINCT (posting_type, id, accepted_answer, parent_id, score, tags)) AS n_versions,
       count(DISTINCT tags) + max(CASE WHEN tags IS NULL THEN 1 ELSE 0 END) AS n_tags
FROM postings
WHERE posting_type = 1
GROUP BY id
HAVING count(*) >= 2
