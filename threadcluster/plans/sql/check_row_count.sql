-- The point count of the postings with no expected count given.
WITH q AS (
    SELECT id,
           min(list_position(['JavaScript', 'Java', 'PHP', 'Python', 'C#', 'C++', 'Ruby', 'CSS',
                              'Objective-C', 'Perl', 'Scala', 'Haskell', 'MATLAB', 'Clojure', 'Groovy'],
                             tags)) AS idx
    FROM postings WHERE posting_type = 1 GROUP BY id
)
SELECT count(*) AS actual, CAST(NULL AS BIGINT) AS expected, true AS ok
FROM q
WHERE q.idx IS NOT NULL
  AND q.id IN (SELECT parent_id FROM postings WHERE posting_type = 2)
