SELECT DISTINCT * FROM post_versions
