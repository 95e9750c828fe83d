-- Answer rows whose parent_id names no question row.
SELECT a.id AS answer_id, a.parent_id, a.score
FROM postings a
WHERE a.posting_type = 2 AND a.parent_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM postings q WHERE q.posting_type = 1 AND q.id = a.parent_id)
