-- Status and redirect location of every non-create request (case-free lookup).
WITH req AS (
    SELECT DISTINCT ON (request_id) request_id, ts, coalesce(query_string, '') AS qs, is_https
    FROM hit_requests
),
routed AS (
    SELECT *,
        CASE WHEN regexp_matches(qs, '(^|&)submit(=|&|$)') THEN 'create'
             WHEN qs = '' THEN 'landing'
             WHEN strlen(qs) = 6 THEN 'lookup'
             WHEN strlen(qs) > 6 THEN 'code_too_long'
             ELSE 'code_too_short' END AS route
    FROM req
),
idx AS (
    SELECT lower(short_link_ID) AS code_key, count(*) AS n, min(long_link) AS long_link
    FROM link_mapping GROUP BY 1
)
SELECT request_id,
    CASE WHEN route <> 'lookup' THEN route WHEN idx.n = 1 THEN 'found' ELSE 'not_found' END AS status,
    CASE WHEN route = 'lookup' AND idx.n = 1 THEN
        (CASE WHEN is_https THEN 'https://' ELSE 'http://' END)
        || regexp_replace(idx.long_link, '^(?i)https?://', '') END AS location
FROM routed LEFT JOIN idx ON route = 'lookup' AND idx.code_key = lower(qs)
WHERE route <> 'create'
