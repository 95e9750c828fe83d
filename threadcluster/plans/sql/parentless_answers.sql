-- Answer rows without a parent_id.
SELECT id, score, tags FROM postings WHERE posting_type = 2 AND parent_id IS NULL
