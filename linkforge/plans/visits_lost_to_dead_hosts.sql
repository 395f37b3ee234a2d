-- Registry rows whose host didn't resolve when visitors were sent there.
WITH requests AS (SELECT DISTINCT * FROM hit_requests),
codes AS (
  SELECT lower(short_link_ID) AS code_key, min(entry) AS entry,
    nullif(lower(regexp_extract(
      CASE WHEN regexp_matches(min(long_link), '^[A-Za-z][A-Za-z0-9+.-]*://') THEN min(long_link) ELSE 'http://' || min(long_link) END,
      '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)', 1)), '') AS host
  FROM link_mapping GROUP BY 1 HAVING count(*) = 1
),
hits AS (
  SELECT c.entry, c.host, r.ts FROM requests r JOIN codes c ON lower(r.query_string) = c.code_key
  WHERE strlen(r.query_string) = 6 AND NOT regexp_matches(r.query_string, '(^|&)submit(=|&|$)')
),
octets AS (SELECT '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])' AS o),
lookups AS (
  SELECT lower(host) AS host, asked_at, coalesce(bool_and(NOT coalesce(regexp_matches(ip, '^' || o || '(\.' || o || '){3}$'), false)), true) AS failed
  FROM host_lookups, octets GROUP BY ALL
),
judged AS (
  SELECT h.*, coalesce(l.failed AND NOT regexp_matches(h.host, '^[0-9]+(\.[0-9]+){3}$'), false) AS lost
  FROM hits h ASOF LEFT JOIN lookups l ON h.host = l.host AND h.ts >= l.asked_at
)
SELECT entry, host, count(*) AS hits, count(*) FILTER (lost) AS lost_hits,
  min(ts) FILTER (lost) AS first_lost, max(ts) FILTER (lost) AS last_lost
FROM judged GROUP BY entry, host HAVING lost_hits > 0
