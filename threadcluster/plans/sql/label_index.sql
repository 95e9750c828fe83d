-- 0-based position of each question's tag in the 15 labels, by exact equality.
SELECT id, tags,
       CAST(list_position(['JavaScript', 'Java', 'PHP', 'Python', 'C#', 'C++', 'Ruby', 'CSS',
                           'Objective-C', 'Perl', 'Scala', 'Haskell', 'MATLAB', 'Clojure', 'Groovy'],
                          tags) - 1 AS INTEGER) AS label_idx
FROM postings
WHERE posting_type = 1
