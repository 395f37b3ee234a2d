-- Earliest valid, live, unregistered submission of each new URL key.
WITH subs AS (
    SELECT DISTINCT ON (request_id) request_id, ts, url FROM url_submissions
),
norm AS (
    SELECT request_id, ts, url,
        regexp_replace(url, '^https?://', '') AS long_link,
        lower(regexp_replace(url, '^https?://', '')) AS url_key,
        nullif(lower(regexp_extract(
            CASE WHEN regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://') THEN url ELSE 'http://' || url END,
            '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)', 1)), '') AS host
    FROM subs
),
syn AS (
    SELECT *,
        CASE WHEN url IS NULL OR url = '' THEN 'empty'
             WHEN host IS NULL THEN 'no_host'
             WHEN contains(url, ' ') THEN 'has_space' END AS syntax
    FROM norm
),
dns AS (
    SELECT lower(host) AS host, min(ip) AS ip FROM host_addresses
    WHERE regexp_matches(ip, '^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}$') GROUP BY 1
),
live AS (
    SELECT s.*,
        CASE WHEN regexp_matches(s.host, '^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}$') THEN s.host ELSE d.ip END AS ip
    FROM syn s LEFT JOIN dns d ON d.host = s.host
),
reg AS (
    SELECT lower(long_link) AS url_key, arg_min(short_link_ID, entry) AS code FROM link_mapping GROUP BY 1
),
judged AS (
    SELECT l.*, r.code AS registered_code,
        CASE WHEN syntax IS NOT NULL THEN syntax
             WHEN ip IS NULL THEN 'unreachable'
             WHEN r.code IS NOT NULL THEN 'existing'
             WHEN length(long_link) > 500 THEN 'too_long' END AS status
    FROM live l LEFT JOIN reg r ON r.url_key = l.url_key
),
new_urls AS (
    SELECT url_key, request_id, ts, long_link, ip FROM (
        SELECT *, row_number() OVER (PARTITION BY url_key ORDER BY ts, request_id) AS rn
        FROM judged WHERE status IS NULL
    ) WHERE rn = 1
)
SELECT url_key, request_id, ts, long_link, ip FROM new_urls
