WITH labels AS (
    SELECT unnest(['JavaScript', 'Java', 'PHP', 'Python', 'C#', 'C++', 'Ruby', 'CSS', 'Objective-C', 'Perl', 'Scala', 'Haskell', 'MATLAB', 'Clojure', 'Groovy']) AS label, generate_subscripts(['JavaScript', 'Java', 'PHP', 'Python', 'C#', 'C++', 'Ruby', 'CSS', 'Objective-C', 'Perl', 'Scala', 'Haskell', 'MATLAB', 'Clojure', 'Groovy'], 1) AS place
), named AS (
    SELECT DISTINCT tags, unnest(CASE WHEN tags LIKE '<%>' THEN string_split(tags[2:-2], '><') ELSE [tags] END) AS name
    FROM postings WHERE posting_type = 1 AND tags IS NOT NULL
), repaired AS (
    SELECT tags, arg_min(label, place) AS label FROM named
    JOIN labels ON regexp_matches(trim(name, ' ' || chr(9) || chr(10) || chr(13)), '^[ -~]+$')
               AND lower(trim(name, ' ' || chr(9) || chr(10) || chr(13))) = lower(label)
    GROUP BY tags
)
SELECT posting_type, id, accepted_answer, parent_id, score,
       CASE WHEN posting_type = 1 THEN coalesce(label, p.tags) ELSE p.tags END AS tags
FROM postings p LEFT JOIN repaired r ON p.tags = r.tags
