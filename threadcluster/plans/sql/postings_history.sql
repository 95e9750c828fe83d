WITH c AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at, change_id) AS valid_to
    FROM (SELECT DISTINCT * FROM post_versions)
)
SELECT posting_type, id, accepted_answer, parent_id, score, tags, NULL::TIMESTAMP AS valid_from,
       (SELECT min(changed_at) FROM post_versions v WHERE v.id = p.id) AS valid_to
FROM postings p
UNION ALL
SELECT posting_type, id, accepted_answer, parent_id, score, tags, changed_at, valid_to
FROM c WHERE NOT deleted AND valid_to IS DISTINCT FROM changed_at
