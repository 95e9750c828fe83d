-- Every answer row with a parent, keyed by the question it answers.
SELECT parent_id AS question_id, id AS answer_id, score
FROM postings
WHERE posting_type = 2 AND parent_id IS NOT NULL
