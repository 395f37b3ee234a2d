-- Keys winning a code per allocation round, for code lengths 2, 3 and 6.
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
pending_2_0 AS (SELECT url_key, ts, request_id FROM new_urls),
judge_2_0 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:0:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:0:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:0:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:0:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:0:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:0:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending_2_0 p
),
rank_2_0 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping) AS blocked
    FROM judge_2_0
),
won_2_0 AS (
    SELECT url_key, ts, request_id, code, 0 AS attempt FROM rank_2_0
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending_2_1 AS (
    SELECT url_key, ts, request_id FROM pending_2_0 WHERE url_key NOT IN (SELECT url_key FROM won_2_0)
),
judge_2_1 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:1:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:1:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:1:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:1:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:1:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:1:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending_2_1 p
),
rank_2_1 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won_2_0) AS blocked
    FROM judge_2_1
),
won_2_1 AS (
    SELECT url_key, ts, request_id, code, 1 AS attempt FROM rank_2_1
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending_2_2 AS (
    SELECT url_key, ts, request_id FROM pending_2_1 WHERE url_key NOT IN (SELECT url_key FROM won_2_1)
),
judge_2_2 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:2:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:2:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:2:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:2:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:2:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:2:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending_2_2 p
),
rank_2_2 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won_2_0 UNION ALL SELECT lower(code) FROM won_2_1) AS blocked
    FROM judge_2_2
),
won_2_2 AS (
    SELECT url_key, ts, request_id, code, 2 AS attempt FROM rank_2_2
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending_2_3 AS (
    SELECT url_key, ts, request_id FROM pending_2_2 WHERE url_key NOT IN (SELECT url_key FROM won_2_2)
),
judge_2_3 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:3:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:3:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:3:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:3:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:3:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:3:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending_2_3 p
),
rank_2_3 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won_2_0 UNION ALL SELECT lower(code) FROM won_2_1 UNION ALL SELECT lower(code) FROM won_2_2) AS blocked
    FROM judge_2_3
),
won_2_3 AS (
    SELECT url_key, ts, request_id, code, 3 AS attempt FROM rank_2_3
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending_2_4 AS (
    SELECT url_key, ts, request_id FROM pending_2_3 WHERE url_key NOT IN (SELECT url_key FROM won_2_3)
),
judge_2_4 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:4:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:4:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:4:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:4:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:4:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:4:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending_2_4 p
),
rank_2_4 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won_2_0 UNION ALL SELECT lower(code) FROM won_2_1 UNION ALL SELECT lower(code) FROM won_2_2 UNION ALL SELECT lower(code) FROM won_2_3) AS blocked
    FROM judge_2_4
),
won_2_4 AS (
    SELECT url_key, ts, request_id, code, 4 AS attempt FROM rank_2_4
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending_2_5 AS (
    SELECT url_key, ts, request_id FROM pending_2_4 WHERE url_key NOT IN (SELECT url_key FROM won_2_4)
),
judge_2_5 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:5:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:5:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:5:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:5:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:5:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:5:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending_2_5 p
),
rank_2_5 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won_2_0 UNION ALL SELECT lower(code) FROM won_2_1 UNION ALL SELECT lower(code) FROM won_2_2 UNION ALL SELECT lower(code) FROM won_2_3 UNION ALL SELECT lower(code) FROM won_2_4) AS blocked
    FROM judge_2_5
),
won_2_5 AS (
    SELECT url_key, ts, request_id, code, 5 AS attempt FROM rank_2_5
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending_2_6 AS (
    SELECT url_key, ts, request_id FROM pending_2_5 WHERE url_key NOT IN (SELECT url_key FROM won_2_5)
),
judge_2_6 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:6:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:6:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:6:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:6:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:6:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:6:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending_2_6 p
),
rank_2_6 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won_2_0 UNION ALL SELECT lower(code) FROM won_2_1 UNION ALL SELECT lower(code) FROM won_2_2 UNION ALL SELECT lower(code) FROM won_2_3 UNION ALL SELECT lower(code) FROM won_2_4 UNION ALL SELECT lower(code) FROM won_2_5) AS blocked
    FROM judge_2_6
),
won_2_6 AS (
    SELECT url_key, ts, request_id, code, 6 AS attempt FROM rank_2_6
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending_2_7 AS (
    SELECT url_key, ts, request_id FROM pending_2_6 WHERE url_key NOT IN (SELECT url_key FROM won_2_6)
),
judge_2_7 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:7:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:7:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:7:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:7:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:7:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:7:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending_2_7 p
),
rank_2_7 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won_2_0 UNION ALL SELECT lower(code) FROM won_2_1 UNION ALL SELECT lower(code) FROM won_2_2 UNION ALL SELECT lower(code) FROM won_2_3 UNION ALL SELECT lower(code) FROM won_2_4 UNION ALL SELECT lower(code) FROM won_2_5 UNION ALL SELECT lower(code) FROM won_2_6) AS blocked
    FROM judge_2_7
),
won_2_7 AS (
    SELECT url_key, ts, request_id, code, 7 AS attempt FROM rank_2_7
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending_2_8 AS (
    SELECT url_key, ts, request_id FROM pending_2_7 WHERE url_key NOT IN (SELECT url_key FROM won_2_7)
),
allocated_2_ AS (
    SELECT * FROM won_2_0 UNION ALL SELECT * FROM won_2_1 UNION ALL SELECT * FROM won_2_2 UNION ALL SELECT * FROM won_2_3 UNION ALL SELECT * FROM won_2_4 UNION ALL SELECT * FROM won_2_5 UNION ALL SELECT * FROM won_2_6 UNION ALL SELECT * FROM won_2_7
    UNION ALL SELECT url_key, ts, request_id, NULL AS code, NULL AS attempt FROM pending_2_8
),
pending_3_0 AS (SELECT url_key, ts, request_id FROM new_urls),
judge_3_0 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:0:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:0:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:0:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:0:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:0:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:0:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:0:' || p.url_key), 9, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:0:' || p.url_key), 9, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:0:' || p.url_key), 9, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending_3_0 p
),
rank_3_0 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping) AS blocked
    FROM judge_3_0
),
won_3_0 AS (
    SELECT url_key, ts, request_id, code, 0 AS attempt FROM rank_3_0
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending_3_1 AS (
    SELECT url_key, ts, request_id FROM pending_3_0 WHERE url_key NOT IN (SELECT url_key FROM won_3_0)
),
judge_3_1 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:1:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:1:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:1:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:1:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:1:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:1:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:1:' || p.url_key), 9, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:1:' || p.url_key), 9, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:1:' || p.url_key), 9, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending_3_1 p
),
rank_3_1 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won_3_0) AS blocked
    FROM judge_3_1
),
won_3_1 AS (
    SELECT url_key, ts, request_id, code, 1 AS attempt FROM rank_3_1
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending_3_2 AS (
    SELECT url_key, ts, request_id FROM pending_3_1 WHERE url_key NOT IN (SELECT url_key FROM won_3_1)
),
judge_3_2 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:2:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:2:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:2:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:2:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:2:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:2:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:2:' || p.url_key), 9, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:2:' || p.url_key), 9, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:2:' || p.url_key), 9, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending_3_2 p
),
rank_3_2 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won_3_0 UNION ALL SELECT lower(code) FROM won_3_1) AS blocked
    FROM judge_3_2
),
won_3_2 AS (
    SELECT url_key, ts, request_id, code, 2 AS attempt FROM rank_3_2
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending_3_3 AS (
    SELECT url_key, ts, request_id FROM pending_3_2 WHERE url_key NOT IN (SELECT url_key FROM won_3_2)
),
judge_3_3 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:3:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:3:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:3:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:3:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:3:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:3:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:3:' || p.url_key), 9, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:3:' || p.url_key), 9, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:3:' || p.url_key), 9, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending_3_3 p
),
rank_3_3 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won_3_0 UNION ALL SELECT lower(code) FROM won_3_1 UNION ALL SELECT lower(code) FROM won_3_2) AS blocked
    FROM judge_3_3
),
won_3_3 AS (
    SELECT url_key, ts, request_id, code, 3 AS attempt FROM rank_3_3
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending_3_4 AS (
    SELECT url_key, ts, request_id FROM pending_3_3 WHERE url_key NOT IN (SELECT url_key FROM won_3_3)
),
judge_3_4 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:4:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:4:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:4:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:4:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:4:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:4:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:4:' || p.url_key), 9, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:4:' || p.url_key), 9, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:4:' || p.url_key), 9, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending_3_4 p
),
rank_3_4 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won_3_0 UNION ALL SELECT lower(code) FROM won_3_1 UNION ALL SELECT lower(code) FROM won_3_2 UNION ALL SELECT lower(code) FROM won_3_3) AS blocked
    FROM judge_3_4
),
won_3_4 AS (
    SELECT url_key, ts, request_id, code, 4 AS attempt FROM rank_3_4
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending_3_5 AS (
    SELECT url_key, ts, request_id FROM pending_3_4 WHERE url_key NOT IN (SELECT url_key FROM won_3_4)
),
judge_3_5 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:5:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:5:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:5:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:5:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:5:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:5:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:5:' || p.url_key), 9, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:5:' || p.url_key), 9, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:5:' || p.url_key), 9, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending_3_5 p
),
rank_3_5 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won_3_0 UNION ALL SELECT lower(code) FROM won_3_1 UNION ALL SELECT lower(code) FROM won_3_2 UNION ALL SELECT lower(code) FROM won_3_3 UNION ALL SELECT lower(code) FROM won_3_4) AS blocked
    FROM judge_3_5
),
won_3_5 AS (
    SELECT url_key, ts, request_id, code, 5 AS attempt FROM rank_3_5
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending_3_6 AS (
    SELECT url_key, ts, request_id FROM pending_3_5 WHERE url_key NOT IN (SELECT url_key FROM won_3_5)
),
judge_3_6 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:6:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:6:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:6:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:6:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:6:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:6:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:6:' || p.url_key), 9, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:6:' || p.url_key), 9, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:6:' || p.url_key), 9, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending_3_6 p
),
rank_3_6 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won_3_0 UNION ALL SELECT lower(code) FROM won_3_1 UNION ALL SELECT lower(code) FROM won_3_2 UNION ALL SELECT lower(code) FROM won_3_3 UNION ALL SELECT lower(code) FROM won_3_4 UNION ALL SELECT lower(code) FROM won_3_5) AS blocked
    FROM judge_3_6
),
won_3_6 AS (
    SELECT url_key, ts, request_id, code, 6 AS attempt FROM rank_3_6
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending_3_7 AS (
    SELECT url_key, ts, request_id FROM pending_3_6 WHERE url_key NOT IN (SELECT url_key FROM won_3_6)
),
judge_3_7 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:7:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:7:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:7:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:7:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:7:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:7:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:7:' || p.url_key), 9, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:7:' || p.url_key), 9, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:7:' || p.url_key), 9, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending_3_7 p
),
rank_3_7 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won_3_0 UNION ALL SELECT lower(code) FROM won_3_1 UNION ALL SELECT lower(code) FROM won_3_2 UNION ALL SELECT lower(code) FROM won_3_3 UNION ALL SELECT lower(code) FROM won_3_4 UNION ALL SELECT lower(code) FROM won_3_5 UNION ALL SELECT lower(code) FROM won_3_6) AS blocked
    FROM judge_3_7
),
won_3_7 AS (
    SELECT url_key, ts, request_id, code, 7 AS attempt FROM rank_3_7
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending_3_8 AS (
    SELECT url_key, ts, request_id FROM pending_3_7 WHERE url_key NOT IN (SELECT url_key FROM won_3_7)
),
allocated_3_ AS (
    SELECT * FROM won_3_0 UNION ALL SELECT * FROM won_3_1 UNION ALL SELECT * FROM won_3_2 UNION ALL SELECT * FROM won_3_3 UNION ALL SELECT * FROM won_3_4 UNION ALL SELECT * FROM won_3_5 UNION ALL SELECT * FROM won_3_6 UNION ALL SELECT * FROM won_3_7
    UNION ALL SELECT url_key, ts, request_id, NULL AS code, NULL AS attempt FROM pending_3_8
),
pending_6_0 AS (SELECT url_key, ts, request_id FROM new_urls),
judge_6_0 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:0:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:0:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:0:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:0:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:0:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:0:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:0:' || p.url_key), 9, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:0:' || p.url_key), 9, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:0:' || p.url_key), 9, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:0:' || p.url_key), 13, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:0:' || p.url_key), 13, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:0:' || p.url_key), 13, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:0:' || p.url_key), 17, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:0:' || p.url_key), 17, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:0:' || p.url_key), 17, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:0:' || p.url_key), 21, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:0:' || p.url_key), 21, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:0:' || p.url_key), 21, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending_6_0 p
),
rank_6_0 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping) AS blocked
    FROM judge_6_0
),
won_6_0 AS (
    SELECT url_key, ts, request_id, code, 0 AS attempt FROM rank_6_0
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending_6_1 AS (
    SELECT url_key, ts, request_id FROM pending_6_0 WHERE url_key NOT IN (SELECT url_key FROM won_6_0)
),
judge_6_1 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:1:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:1:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:1:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:1:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:1:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:1:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:1:' || p.url_key), 9, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:1:' || p.url_key), 9, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:1:' || p.url_key), 9, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:1:' || p.url_key), 13, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:1:' || p.url_key), 13, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:1:' || p.url_key), 13, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:1:' || p.url_key), 17, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:1:' || p.url_key), 17, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:1:' || p.url_key), 17, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:1:' || p.url_key), 21, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:1:' || p.url_key), 21, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:1:' || p.url_key), 21, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending_6_1 p
),
rank_6_1 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won_6_0) AS blocked
    FROM judge_6_1
),
won_6_1 AS (
    SELECT url_key, ts, request_id, code, 1 AS attempt FROM rank_6_1
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending_6_2 AS (
    SELECT url_key, ts, request_id FROM pending_6_1 WHERE url_key NOT IN (SELECT url_key FROM won_6_1)
),
judge_6_2 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:2:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:2:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:2:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:2:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:2:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:2:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:2:' || p.url_key), 9, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:2:' || p.url_key), 9, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:2:' || p.url_key), 9, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:2:' || p.url_key), 13, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:2:' || p.url_key), 13, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:2:' || p.url_key), 13, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:2:' || p.url_key), 17, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:2:' || p.url_key), 17, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:2:' || p.url_key), 17, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:2:' || p.url_key), 21, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:2:' || p.url_key), 21, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:2:' || p.url_key), 21, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending_6_2 p
),
rank_6_2 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won_6_0 UNION ALL SELECT lower(code) FROM won_6_1) AS blocked
    FROM judge_6_2
),
won_6_2 AS (
    SELECT url_key, ts, request_id, code, 2 AS attempt FROM rank_6_2
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending_6_3 AS (
    SELECT url_key, ts, request_id FROM pending_6_2 WHERE url_key NOT IN (SELECT url_key FROM won_6_2)
),
judge_6_3 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:3:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:3:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:3:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:3:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:3:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:3:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:3:' || p.url_key), 9, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:3:' || p.url_key), 9, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:3:' || p.url_key), 9, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:3:' || p.url_key), 13, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:3:' || p.url_key), 13, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:3:' || p.url_key), 13, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:3:' || p.url_key), 17, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:3:' || p.url_key), 17, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:3:' || p.url_key), 17, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:3:' || p.url_key), 21, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:3:' || p.url_key), 21, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:3:' || p.url_key), 21, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending_6_3 p
),
rank_6_3 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won_6_0 UNION ALL SELECT lower(code) FROM won_6_1 UNION ALL SELECT lower(code) FROM won_6_2) AS blocked
    FROM judge_6_3
),
won_6_3 AS (
    SELECT url_key, ts, request_id, code, 3 AS attempt FROM rank_6_3
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending_6_4 AS (
    SELECT url_key, ts, request_id FROM pending_6_3 WHERE url_key NOT IN (SELECT url_key FROM won_6_3)
),
judge_6_4 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:4:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:4:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:4:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:4:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:4:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:4:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:4:' || p.url_key), 9, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:4:' || p.url_key), 9, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:4:' || p.url_key), 9, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:4:' || p.url_key), 13, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:4:' || p.url_key), 13, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:4:' || p.url_key), 13, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:4:' || p.url_key), 17, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:4:' || p.url_key), 17, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:4:' || p.url_key), 17, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:4:' || p.url_key), 21, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:4:' || p.url_key), 21, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:4:' || p.url_key), 21, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending_6_4 p
),
rank_6_4 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won_6_0 UNION ALL SELECT lower(code) FROM won_6_1 UNION ALL SELECT lower(code) FROM won_6_2 UNION ALL SELECT lower(code) FROM won_6_3) AS blocked
    FROM judge_6_4
),
won_6_4 AS (
    SELECT url_key, ts, request_id, code, 4 AS attempt FROM rank_6_4
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending_6_5 AS (
    SELECT url_key, ts, request_id FROM pending_6_4 WHERE url_key NOT IN (SELECT url_key FROM won_6_4)
),
judge_6_5 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:5:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:5:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:5:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:5:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:5:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:5:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:5:' || p.url_key), 9, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:5:' || p.url_key), 9, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:5:' || p.url_key), 9, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:5:' || p.url_key), 13, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:5:' || p.url_key), 13, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:5:' || p.url_key), 13, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:5:' || p.url_key), 17, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:5:' || p.url_key), 17, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:5:' || p.url_key), 17, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:5:' || p.url_key), 21, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:5:' || p.url_key), 21, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:5:' || p.url_key), 21, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending_6_5 p
),
rank_6_5 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won_6_0 UNION ALL SELECT lower(code) FROM won_6_1 UNION ALL SELECT lower(code) FROM won_6_2 UNION ALL SELECT lower(code) FROM won_6_3 UNION ALL SELECT lower(code) FROM won_6_4) AS blocked
    FROM judge_6_5
),
won_6_5 AS (
    SELECT url_key, ts, request_id, code, 5 AS attempt FROM rank_6_5
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending_6_6 AS (
    SELECT url_key, ts, request_id FROM pending_6_5 WHERE url_key NOT IN (SELECT url_key FROM won_6_5)
),
judge_6_6 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:6:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:6:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:6:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:6:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:6:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:6:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:6:' || p.url_key), 9, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:6:' || p.url_key), 9, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:6:' || p.url_key), 9, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:6:' || p.url_key), 13, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:6:' || p.url_key), 13, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:6:' || p.url_key), 13, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:6:' || p.url_key), 17, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:6:' || p.url_key), 17, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:6:' || p.url_key), 17, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:6:' || p.url_key), 21, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:6:' || p.url_key), 21, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:6:' || p.url_key), 21, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending_6_6 p
),
rank_6_6 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won_6_0 UNION ALL SELECT lower(code) FROM won_6_1 UNION ALL SELECT lower(code) FROM won_6_2 UNION ALL SELECT lower(code) FROM won_6_3 UNION ALL SELECT lower(code) FROM won_6_4 UNION ALL SELECT lower(code) FROM won_6_5) AS blocked
    FROM judge_6_6
),
won_6_6 AS (
    SELECT url_key, ts, request_id, code, 6 AS attempt FROM rank_6_6
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending_6_7 AS (
    SELECT url_key, ts, request_id FROM pending_6_6 WHERE url_key NOT IN (SELECT url_key FROM won_6_6)
),
judge_6_7 AS (
    SELECT p.*, (CASE WHEN ((('0x' || substr(sha256('0:7:' || p.url_key), 1, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:7:' || p.url_key), 1, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:7:' || p.url_key), 1, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:7:' || p.url_key), 5, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:7:' || p.url_key), 5, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:7:' || p.url_key), 5, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:7:' || p.url_key), 9, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:7:' || p.url_key), 9, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:7:' || p.url_key), 9, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:7:' || p.url_key), 13, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:7:' || p.url_key), 13, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:7:' || p.url_key), 13, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:7:' || p.url_key), 17, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:7:' || p.url_key), 17, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:7:' || p.url_key), 17, 4))::INTEGER) % 520) % 10)::VARCHAR END || CASE WHEN ((('0x' || substr(sha256('0:7:' || p.url_key), 21, 4))::INTEGER) % 520) < 260 THEN substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', (((('0x' || substr(sha256('0:7:' || p.url_key), 21, 4))::INTEGER) % 520) % 52) + 1, 1) ELSE (((('0x' || substr(sha256('0:7:' || p.url_key), 21, 4))::INTEGER) % 520) % 10)::VARCHAR END) AS code FROM pending_6_7 p
),
rank_6_7 AS (
    SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY ts, request_id) AS rn,
        lower(code) IN (SELECT lower(short_link_ID) FROM link_mapping UNION ALL SELECT lower(code) FROM won_6_0 UNION ALL SELECT lower(code) FROM won_6_1 UNION ALL SELECT lower(code) FROM won_6_2 UNION ALL SELECT lower(code) FROM won_6_3 UNION ALL SELECT lower(code) FROM won_6_4 UNION ALL SELECT lower(code) FROM won_6_5 UNION ALL SELECT lower(code) FROM won_6_6) AS blocked
    FROM judge_6_7
),
won_6_7 AS (
    SELECT url_key, ts, request_id, code, 7 AS attempt FROM rank_6_7
    WHERE rn = 1 AND NOT blocked AND lower(code) <> 'submit'
),
pending_6_8 AS (
    SELECT url_key, ts, request_id FROM pending_6_7 WHERE url_key NOT IN (SELECT url_key FROM won_6_7)
),
allocated_6_ AS (
    SELECT * FROM won_6_0 UNION ALL SELECT * FROM won_6_1 UNION ALL SELECT * FROM won_6_2 UNION ALL SELECT * FROM won_6_3 UNION ALL SELECT * FROM won_6_4 UNION ALL SELECT * FROM won_6_5 UNION ALL SELECT * FROM won_6_6 UNION ALL SELECT * FROM won_6_7
    UNION ALL SELECT url_key, ts, request_id, NULL AS code, NULL AS attempt FROM pending_6_8
)
SELECT 2 AS code_length, s.attempt, coalesce(c.winners, 0)::BIGINT AS winners
    FROM (SELECT unnest([0,1,2,3,4,5,6,7,NULL]) AS attempt) s
    LEFT JOIN (SELECT attempt, count(*) AS winners FROM allocated_2_ GROUP BY 1) c
    ON c.attempt IS NOT DISTINCT FROM s.attempt
UNION ALL
SELECT 3 AS code_length, s.attempt, coalesce(c.winners, 0)::BIGINT AS winners
    FROM (SELECT unnest([0,1,2,3,4,5,6,7,NULL]) AS attempt) s
    LEFT JOIN (SELECT attempt, count(*) AS winners FROM allocated_3_ GROUP BY 1) c
    ON c.attempt IS NOT DISTINCT FROM s.attempt
UNION ALL
SELECT 6 AS code_length, s.attempt, coalesce(c.winners, 0)::BIGINT AS winners
    FROM (SELECT unnest([0,1,2,3,4,5,6,7,NULL]) AS attempt) s
    LEFT JOIN (SELECT attempt, count(*) AS winners FROM allocated_6_ GROUP BY 1) c
    ON c.attempt IS NOT DISTINCT FROM s.attempt
