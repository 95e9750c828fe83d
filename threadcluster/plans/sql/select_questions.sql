-- Every question row, keyed by its own id.
SELECT id AS question_id, accepted_answer, score, tags
FROM postings
WHERE posting_type = 1
