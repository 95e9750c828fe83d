-- The ten threads with the most answer rows, ties to the lower question id.
WITH sizes AS (
    SELECT a.parent_id AS question_id, count(*) AS n_answers
    FROM postings a
    WHERE a.posting_type = 2
      AND a.parent_id IN (SELECT id FROM postings WHERE posting_type = 1)
    GROUP BY a.parent_id
)
SELECT CAST(row_number() OVER (ORDER BY n_answers DESC, question_id) AS INTEGER) AS thread_rank,
       question_id, n_answers
FROM sizes
ORDER BY n_answers DESC, question_id
LIMIT 10
