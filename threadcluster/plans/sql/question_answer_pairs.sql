-- One row per matching (question row, answer row).
SELECT q.id AS question_id, q.tags, q.score AS question_score, a.id AS answer_id, a.score AS answer_score
FROM postings q
JOIN postings a ON a.parent_id = q.id
WHERE q.posting_type = 1 AND a.posting_type = 2
