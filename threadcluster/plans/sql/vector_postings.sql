-- One point per answered question with a listed tag: (label index * 50000,
-- best answer score floored at zero).  Of several question rows of one id,
-- the lowest listed label index supplies x.
WITH q AS (
    SELECT id,
           min(list_position(['JavaScript', 'Java', 'PHP', 'Python', 'C#', 'C++', 'Ruby', 'CSS',
                              'Objective-C', 'Perl', 'Scala', 'Haskell', 'MATLAB', 'Clojure', 'Groovy'],
                             tags) - 1) AS idx
    FROM postings WHERE posting_type = 1 GROUP BY id
), best AS (
    SELECT parent_id, max(score) AS best
    FROM postings WHERE posting_type = 2 AND parent_id IS NOT NULL GROUP BY parent_id
)
SELECT q.id, CAST(q.idx AS BIGINT) * 50000 AS x, CAST(greatest(best.best, 0) AS BIGINT) AS y
FROM q JOIN best ON best.parent_id = q.id
WHERE q.idx IS NOT NULL
