-- The change feed with one row per change id.
SELECT DISTINCT * FROM post_versions
