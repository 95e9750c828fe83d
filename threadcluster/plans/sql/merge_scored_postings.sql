-- Best answer scores over the postings after the change feed is merged.
WITH changes AS (
    SELECT DISTINCT * FROM post_versions 
), winners AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
), current_postings AS (
    SELECT posting_type, id, accepted_answer, parent_id, score, tags
    FROM postings p WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.id = p.id)
    UNION ALL
    SELECT posting_type, id, accepted_answer, parent_id, score, tags FROM winners WHERE NOT deleted
), q AS (
    SELECT id, tags, score,
           list_position(['JavaScript', 'Java', 'PHP', 'Python', 'C#', 'C++', 'Ruby', 'CSS',
                          'Objective-C', 'Perl', 'Scala', 'Haskell', 'MATLAB', 'Clojure', 'Groovy'],
                         tags) AS idx
    FROM current_postings WHERE posting_type = 1
), rep AS (
    SELECT id, first(tags ORDER BY idx IS NULL, idx, tags NULLS FIRST, score) AS tags
    FROM q GROUP BY id
), best AS (
    SELECT parent_id, max(score) AS best
    FROM current_postings WHERE posting_type = 2 AND parent_id IS NOT NULL GROUP BY parent_id
)
SELECT rep.id, rep.tags, CAST(greatest(best.best, 0) AS INTEGER) AS high_score
FROM rep JOIN best ON best.parent_id = rep.id
