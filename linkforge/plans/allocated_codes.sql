-- Unique code of every new URL key (length 6, seed 0, 8 rounds).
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
),
pending0 AS (SELECT url_key, ts, request_id FROM new_urls),
judge0 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:0:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:0:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:0:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:0:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:0:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:0:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:0:' || p.url_key), 9, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:0:' || p.url_key), 9, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:0:' || p.url_key), 9, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:0:' || p.url_key), 13, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:0:' || p.url_key), 13, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:0:' || p.url_key), 13, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:0:' || p.url_key), 17, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:0:' || p.url_key), 17, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:0:' || p.url_key), 17, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:0:' || p.url_key), 21, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:0:' || p.url_key), 21, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:0:' || p.url_key), 21, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending0 p
),
rank0 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping) AS blocked
    FROM judge0
),
won0 AS (
    SELECT url_key, ts, request_id, code, 0 AS attempt FROM rank0
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending1 AS (
    SELECT url_key, ts, request_id FROM pending0 WHERE url_key NOT IN (SELECT url_key FROM won0)
),
judge1 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:1:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:1:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:1:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:1:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:1:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:1:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:1:' || p.url_key), 9, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:1:' || p.url_key), 9, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:1:' || p.url_key), 9, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:1:' || p.url_key), 13, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:1:' || p.url_key), 13, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:1:' || p.url_key), 13, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:1:' || p.url_key), 17, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:1:' || p.url_key), 17, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:1:' || p.url_key), 17, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:1:' || p.url_key), 21, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:1:' || p.url_key), 21, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:1:' || p.url_key), 21, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending1 p
),
rank1 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won0) AS blocked
    FROM judge1
),
won1 AS (
    SELECT url_key, ts, request_id, code, 1 AS attempt FROM rank1
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending2 AS (
    SELECT url_key, ts, request_id FROM pending1 WHERE url_key NOT IN (SELECT url_key FROM won1)
),
judge2 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:2:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:2:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:2:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:2:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:2:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:2:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:2:' || p.url_key), 9, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:2:' || p.url_key), 9, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:2:' || p.url_key), 9, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:2:' || p.url_key), 13, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:2:' || p.url_key), 13, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:2:' || p.url_key), 13, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:2:' || p.url_key), 17, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:2:' || p.url_key), 17, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:2:' || p.url_key), 17, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:2:' || p.url_key), 21, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:2:' || p.url_key), 21, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:2:' || p.url_key), 21, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending2 p
),
rank2 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won0 UNION ALL SELECT lower(code) FROM won1) AS blocked
    FROM judge2
),
won2 AS (
    SELECT url_key, ts, request_id, code, 2 AS attempt FROM rank2
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending3 AS (
    SELECT url_key, ts, request_id FROM pending2 WHERE url_key NOT IN (SELECT url_key FROM won2)
),
judge3 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:3:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:3:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:3:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:3:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:3:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:3:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:3:' || p.url_key), 9, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:3:' || p.url_key), 9, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:3:' || p.url_key), 9, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:3:' || p.url_key), 13, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:3:' || p.url_key), 13, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:3:' || p.url_key), 13, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:3:' || p.url_key), 17, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:3:' || p.url_key), 17, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:3:' || p.url_key), 17, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:3:' || p.url_key), 21, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:3:' || p.url_key), 21, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:3:' || p.url_key), 21, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending3 p
),
rank3 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won0 UNION ALL SELECT lower(code) FROM won1 UNION ALL SELECT lower(code) FROM won2) AS blocked
    FROM judge3
),
won3 AS (
    SELECT url_key, ts, request_id, code, 3 AS attempt FROM rank3
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending4 AS (
    SELECT url_key, ts, request_id FROM pending3 WHERE url_key NOT IN (SELECT url_key FROM won3)
),
judge4 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:4:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:4:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:4:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:4:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:4:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:4:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:4:' || p.url_key), 9, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:4:' || p.url_key), 9, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:4:' || p.url_key), 9, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:4:' || p.url_key), 13, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:4:' || p.url_key), 13, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:4:' || p.url_key), 13, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:4:' || p.url_key), 17, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:4:' || p.url_key), 17, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:4:' || p.url_key), 17, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:4:' || p.url_key), 21, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:4:' || p.url_key), 21, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:4:' || p.url_key), 21, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending4 p
),
rank4 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won0 UNION ALL SELECT lower(code) FROM won1 UNION ALL SELECT lower(code) FROM won2 UNION ALL SELECT lower(code) FROM won3) AS blocked
    FROM judge4
),
won4 AS (
    SELECT url_key, ts, request_id, code, 4 AS attempt FROM rank4
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending5 AS (
    SELECT url_key, ts, request_id FROM pending4 WHERE url_key NOT IN (SELECT url_key FROM won4)
),
judge5 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:5:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:5:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:5:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:5:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:5:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:5:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:5:' || p.url_key), 9, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:5:' || p.url_key), 9, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:5:' || p.url_key), 9, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:5:' || p.url_key), 13, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:5:' || p.url_key), 13, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:5:' || p.url_key), 13, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:5:' || p.url_key), 17, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:5:' || p.url_key), 17, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:5:' || p.url_key), 17, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:5:' || p.url_key), 21, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:5:' || p.url_key), 21, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:5:' || p.url_key), 21, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending5 p
),
rank5 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won0 UNION ALL SELECT lower(code) FROM won1 UNION ALL SELECT lower(code) FROM won2 UNION ALL SELECT lower(code) FROM won3 UNION ALL SELECT lower(code) FROM won4) AS blocked
    FROM judge5
),
won5 AS (
    SELECT url_key, ts, request_id, code, 5 AS attempt FROM rank5
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending6 AS (
    SELECT url_key, ts, request_id FROM pending5 WHERE url_key NOT IN (SELECT url_key FROM won5)
),
judge6 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:6:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:6:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:6:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:6:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:6:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:6:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:6:' || p.url_key), 9, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:6:' || p.url_key), 9, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:6:' || p.url_key), 9, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:6:' || p.url_key), 13, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:6:' || p.url_key), 13, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:6:' || p.url_key), 13, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:6:' || p.url_key), 17, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:6:' || p.url_key), 17, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:6:' || p.url_key), 17, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:6:' || p.url_key), 21, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:6:' || p.url_key), 21, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:6:' || p.url_key), 21, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending6 p
),
rank6 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won0 UNION ALL SELECT lower(code) FROM won1 UNION ALL SELECT lower(code) FROM won2 UNION ALL SELECT lower(code) FROM won3 UNION ALL SELECT lower(code) FROM won4 UNION ALL SELECT lower(code) FROM won5) AS blocked
    FROM judge6
),
won6 AS (
    SELECT url_key, ts, request_id, code, 6 AS attempt FROM rank6
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending7 AS (
    SELECT url_key, ts, request_id FROM pending6 WHERE url_key NOT IN (SELECT url_key FROM won6)
),
judge7 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:7:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:7:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:7:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:7:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:7:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:7:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:7:' || p.url_key), 9, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:7:' || p.url_key), 9, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:7:' || p.url_key), 9, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:7:' || p.url_key), 13, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:7:' || p.url_key), 13, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:7:' || p.url_key), 13, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:7:' || p.url_key), 17, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:7:' || p.url_key), 17, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:7:' || p.url_key), 17, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:7:' || p.url_key), 21, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:7:' || p.url_key), 21, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:7:' || p.url_key), 21, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending7 p
),
rank7 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won0 UNION ALL SELECT lower(code) FROM won1 UNION ALL SELECT lower(code) FROM won2 UNION ALL SELECT lower(code) FROM won3 UNION ALL SELECT lower(code) FROM won4 UNION ALL SELECT lower(code) FROM won5 UNION ALL SELECT lower(code) FROM won6) AS blocked
    FROM judge7
),
won7 AS (
    SELECT url_key, ts, request_id, code, 7 AS attempt FROM rank7
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending8 AS (
    SELECT url_key, ts, request_id FROM pending7 WHERE url_key NOT IN (SELECT url_key FROM won7)
),
allocated AS (
    SELECT * FROM won0 UNION ALL SELECT * FROM won1 UNION ALL SELECT * FROM won2 UNION ALL SELECT * FROM won3 UNION ALL SELECT * FROM won4 UNION ALL SELECT * FROM won5 UNION ALL SELECT * FROM won6 UNION ALL SELECT * FROM won7
    UNION ALL SELECT url_key, ts, request_id, NULL AS code, NULL AS attempt FROM pending8
)
SELECT url_key, code AS short_link_ID, attempt::INTEGER AS attempt FROM allocated
