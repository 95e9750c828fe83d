-- Per label: answered questions, exact median ((a + b) div 2 for even counts)
-- and maximum of the best answer score.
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
), ranked AS (
    SELECT label, y, row_number() OVER (PARTITION BY label ORDER BY y) AS r, count(*) OVER (PARTITION BY label) AS n
    FROM pts
)
SELECT label, max(n) AS n_questions,
       (sum(y) FILTER (WHERE r = (n + 1) // 2) + sum(y) FILTER (WHERE r = n // 2 + 1)) // 2 AS median_score,
       max(y) AS max_score
FROM ranked GROUP BY label
