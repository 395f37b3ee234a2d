-- Request outcomes with links expired by the terms in force at each request.
WITH requests AS (SELECT DISTINCT * FROM hit_requests),
routed AS (
  SELECT request_id, ts, is_https, coalesce(query_string, '') AS qs,
    CASE WHEN regexp_matches(coalesce(query_string, ''), '(^|&)submit(=|&|$)') THEN 'create'
         WHEN coalesce(query_string, '') = '' THEN 'landing'
         WHEN strlen(query_string) = 6 THEN 'lookup'
         WHEN strlen(query_string) > 6 THEN 'code_too_long' ELSE 'code_too_short' END AS route
  FROM requests
),
codes AS (
  SELECT lower(short_link_ID) AS code_key, min(entry) AS entry, min(long_link) AS long_link
  FROM link_mapping GROUP BY 1 HAVING count(*) = 1
),
resolved AS (
  SELECT r.*, c.entry, c.long_link
  FROM routed r LEFT JOIN codes c ON r.route = 'lookup' AND lower(r.qs) = c.code_key
  WHERE r.route <> 'create'
),
terms AS (SELECT DISTINCT * FROM link_terms),
held AS (
  SELECT r.*, coalesce(t.expires_at <= r.ts, false) AS expired
  FROM resolved r ASOF LEFT JOIN terms t ON r.entry = t.entry AND r.ts >= t.set_at
)
SELECT request_id,
  CASE WHEN route <> 'lookup' THEN route WHEN entry IS NULL THEN 'not_found' WHEN expired THEN 'expired' ELSE 'found' END AS status,
  CASE WHEN entry IS NOT NULL AND NOT expired
       THEN CASE WHEN is_https THEN 'https://' ELSE 'http://' END || regexp_replace(long_link, '^https?://', '', 'i') END AS location
FROM held
