-- Best answer score per answered question, floored at zero.  Of several
-- differing question rows of one id, the tag comes from the row with a listed
-- label of the lowest index, then the smallest tag, then the lowest score.
WITH q AS (
    SELECT id, tags, score,
           list_position(['JavaScript', 'Java', 'PHP', 'Python', 'C#', 'C++', 'Ruby', 'CSS',
                          'Objective-C', 'Perl', 'Scala', 'Haskell', 'MATLAB', 'Clojure', 'Groovy'],
                         tags) AS idx
    FROM postings WHERE posting_type = 1
), rep AS (
    SELECT id, first(tags ORDER BY idx IS NULL, idx, tags NULLS FIRST, score) AS tags
    FROM q GROUP BY id
), best AS (
    SELECT parent_id, max(score) AS best
    FROM postings WHERE posting_type = 2 AND parent_id IS NOT NULL GROUP BY parent_id
)
SELECT rep.id, rep.tags, CAST(greatest(best.best, 0) AS INTEGER) AS high_score
FROM rep JOIN best ON best.parent_id = rep.id
