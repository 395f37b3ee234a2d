-- Found hits per registry row split by exact-case matches.
WITH req AS (
    SELECT DISTINCT ON (request_id) request_id, ts, query_string, coalesce(query_string, '') AS qs, is_https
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
    SELECT lower(short_link_ID) AS code_key, count(*) AS n,
        arg_min(entry, entry) AS entry, arg_min(short_link_ID, entry) AS short_link_ID,
        arg_min(long_link, entry) AS long_link, arg_min(op_time, entry) AS op_time
    FROM link_mapping GROUP BY 1
),
found AS (
    SELECT r.*, i.entry, i.short_link_ID, i.long_link, i.op_time
    FROM routed r JOIN idx i ON i.code_key = lower(r.qs) AND i.n = 1
    WHERE r.route = 'lookup'
)
SELECT entry, count(*) AS hits, count(*) FILTER (WHERE qs = short_link_ID) AS exact_case_hits,
    count(*) - count(*) FILTER (WHERE qs = short_link_ID) AS folded_hits
FROM found GROUP BY entry
