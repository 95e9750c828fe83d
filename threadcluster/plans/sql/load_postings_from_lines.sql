-- Valid raw lines as typed postings: split at commas, trailing empty fields
-- dropped, strict integers (optional sign, ASCII digits, within range).
WITH parsed AS (
    SELECT value, parts, len(parts) AS n_fields,
           len(parts) >= 5
           AND regexp_full_match(parts[1], '[+-]?[0-9]+') AND TRY_CAST(parts[1] AS INTEGER) IS NOT NULL
           AND regexp_full_match(parts[2], '[+-]?[0-9]+') AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL
           AND (parts[3] = '' OR (regexp_full_match(parts[3], '[+-]?[0-9]+') AND TRY_CAST(parts[3] AS BIGINT) IS NOT NULL))
           AND (parts[4] = '' OR (regexp_full_match(parts[4], '[+-]?[0-9]+') AND TRY_CAST(parts[4] AS BIGINT) IS NOT NULL))
           AND regexp_full_match(parts[5], '[+-]?[0-9]+') AND TRY_CAST(parts[5] AS INTEGER) IS NOT NULL AS valid
    FROM (SELECT value, string_split(regexp_replace(value, ',+$', ''), ',') AS parts FROM posting_lines)
)
SELECT CAST(parts[1] AS INTEGER) AS posting_type, CAST(parts[2] AS BIGINT) AS id,
       CAST(nullif(parts[3], '') AS BIGINT) AS accepted_answer, CAST(nullif(parts[4], '') AS BIGINT) AS parent_id,
       CAST(parts[5] AS INTEGER) AS score, CASE WHEN n_fields >= 6 THEN parts[6] END AS tags
FROM parsed WHERE valid
