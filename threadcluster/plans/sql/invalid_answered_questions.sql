-- Distinct (id, tags) of answered questions whose tag is null or unlisted.
WITH n AS (
    SELECT parent_id, count(*) AS n_answers
    FROM postings WHERE posting_type = 2 AND parent_id IS NOT NULL GROUP BY parent_id
), bad AS (
    SELECT DISTINCT id, tags FROM postings
    WHERE posting_type = 1
      AND (tags IS NULL OR NOT list_contains(['JavaScript', 'Java', 'PHP', 'Python', 'C#', 'C++', 'Ruby', 'CSS',
                                              'Objective-C', 'Perl', 'Scala', 'Haskell', 'MATLAB', 'Clojure',
                                              'Groovy'], tags))
)
SELECT bad.id, bad.tags, CASE WHEN bad.tags IS NULL THEN 'no_tag' ELSE 'unlisted_tag' END AS reason,
       n.n_answers
FROM bad JOIN n ON n.parent_id = bad.id
