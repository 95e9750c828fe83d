-- Rows and distinct ids per record kind, with the role the jobs give it.
SELECT posting_type, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       CASE posting_type WHEN 1 THEN 'question' WHEN 2 THEN 'answer' ELSE 'ignored' END AS role
FROM postings
GROUP BY posting_type
