-- Question tags that are not exactly one of the 15 labels.
SELECT q.tags, count(*) AS n_rows,
       count(*) FILTER (WHERE q.id IN (SELECT parent_id FROM postings WHERE posting_type = 2)) AS n_answered
FROM postings q
WHERE q.posting_type = 1 AND q.tags IS NOT NULL
  AND NOT list_contains(['JavaScript', 'Java', 'PHP', 'Python', 'C#', 'C++', 'Ruby', 'CSS',
                         'Objective-C', 'Perl', 'Scala', 'Haskell', 'MATLAB', 'Clojure', 'Groovy'], q.tags)
GROUP BY q.tags
