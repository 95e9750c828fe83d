-- Points of the answered questions per label and power-of-two score bucket:
-- bucket 0 is the score 0, bucket b holds 2^(b-1) to 2^b - 1.
WITH q AS (
    SELECT id,
           min(list_position(['JavaScript', 'Java', 'PHP', 'Python', 'C#', 'C++', 'Ruby', 'CSS',
                              'Objective-C', 'Perl', 'Scala', 'Haskell', 'MATLAB', 'Clojure', 'Groovy'],
                             tags)) AS pos
    FROM postings WHERE posting_type = 1 GROUP BY id
), best AS (
    SELECT parent_id, max(score) AS best
    FROM postings WHERE posting_type = 2 AND parent_id IS NOT NULL GROUP BY parent_id
), pts AS (
    SELECT ['JavaScript', 'Java', 'PHP', 'Python', 'C#', 'C++', 'Ruby', 'CSS',
            'Objective-C', 'Perl', 'Scala', 'Haskell', 'MATLAB', 'Clojure', 'Groovy'][q.pos] AS label,
           CAST(greatest(best.best, 0) AS BIGINT) AS y
    FROM q JOIN best ON best.parent_id = q.id
    WHERE q.pos IS NOT NULL
), bucketed AS (
    SELECT label, CASE WHEN y = 0 THEN 0 ELSE length(bin(y)) END AS bucket FROM pts
)
SELECT label, CAST(bucket AS INTEGER) AS bucket,
       CAST(CASE WHEN bucket = 0 THEN 0 ELSE 1 << (bucket - 1) END AS BIGINT) AS min_score,
       CAST(CASE WHEN bucket = 0 THEN 0 ELSE (1 << bucket) - 1 END AS BIGINT) AS max_score,
       count(*) AS n_questions
FROM bucketed GROUP BY label, bucket
