-- The snapshot with only the changes made up to 2026-04-01 00:00 UTC applied.
WITH changes AS (
    SELECT DISTINCT * FROM post_versions WHERE changed_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
), winners AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
), current_postings AS (
    SELECT posting_type, id, accepted_answer, parent_id, score, tags
    FROM postings p WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.id = p.id)
    UNION ALL
    SELECT posting_type, id, accepted_answer, parent_id, score, tags FROM winners WHERE NOT deleted
)
SELECT * FROM current_postings
