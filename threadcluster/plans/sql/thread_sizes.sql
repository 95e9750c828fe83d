-- Answer rows and distinct answer ids per answered question.
SELECT a.parent_id AS question_id, count(*) AS n_answers, count(DISTINCT a.id) AS n_answer_ids
FROM postings a
WHERE a.posting_type = 2
  AND a.parent_id IN (SELECT id FROM postings WHERE posting_type = 1)
GROUP BY a.parent_id
