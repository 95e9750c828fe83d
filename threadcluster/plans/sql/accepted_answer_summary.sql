WITH q AS (
    SELECT DISTINCT id, tags, accepted_answer FROM postings
    WHERE posting_type = 1 AND accepted_answer IS NOT NULL AND tags IN ('JavaScript', 'Java', 'PHP', 'Python', 'C#', 'C++', 'Ruby', 'CSS', 'Objective-C', 'Perl', 'Scala', 'Haskell', 'MATLAB', 'Clojure', 'Groovy')
), a AS (
    SELECT parent_id, id, score FROM postings WHERE posting_type = 2
), judged AS (
    SELECT tags,
           (SELECT max(score) FROM a WHERE a.parent_id = q.id AND a.id = q.accepted_answer) AS own,
           (SELECT max(score) FROM a WHERE a.parent_id = q.id) AS best
    FROM q
)
SELECT tags AS label, count(*) AS n_accepted, count(*) - count(own) AS n_missing,
       count(*) FILTER (own = best) AS n_best, 100.0::DOUBLE * count(*) FILTER (own = best) / nullif(count(own), 0) AS best_pct
FROM judged GROUP BY tags
