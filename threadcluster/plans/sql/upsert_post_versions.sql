-- The snapshot with the change feed merged: per id the change with the
-- greatest changed_at, then change_id, replaces the base rows; deletions remove the id.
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
)
SELECT * FROM current_postings
