-- Raw lines per parse outcome.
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
SELECT CASE WHEN valid THEN 'valid' ELSE CASE WHEN n_fields < 5 THEN 'too_few_fields' ELSE 'bad_integer' END END AS outcome, count(*) AS n_lines FROM parsed GROUP BY outcome
