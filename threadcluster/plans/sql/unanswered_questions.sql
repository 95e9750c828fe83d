-- Question rows whose id no answer row names as parent.
SELECT q.id, q.score, q.tags
FROM postings q
WHERE q.posting_type = 1
  AND NOT EXISTS (SELECT 1 FROM postings a WHERE a.posting_type = 2 AND a.parent_id = q.id)
