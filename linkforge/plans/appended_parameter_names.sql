-- Parameter names appended after a registered code in too-long requests, per day.
WITH req AS (
    SELECT DISTINCT ON (request_id) request_id, ts, coalesce(query_string, '') AS qs FROM hit_requests
),
routed AS (
    SELECT *, CASE WHEN regexp_matches(qs, '(^|&)submit(=|&|$)') THEN 'create'
                   WHEN qs = '' THEN 'landing'
                   WHEN strlen(qs) = 6 THEN 'lookup'
                   WHEN strlen(qs) > 6 THEN 'code_too_long'
                   ELSE 'code_too_short' END AS route
    FROM req
),
idx AS (SELECT lower(short_link_ID) AS code_key FROM link_mapping GROUP BY 1 HAVING count(*) = 1),
heads AS (
    SELECT request_id, ts, qs, regexp_extract(qs, '^([^&?]*)', 1) AS head FROM routed WHERE route = 'code_too_long'
),
recovered AS (
    SELECT h.* FROM heads h JOIN idx i ON i.code_key = lower(h.head) WHERE strlen(h.head) = 6
),
names AS (
    SELECT request_id, ts,
        list_distinct(list_filter(
            list_transform(string_split_regex(substr(qs, length(head) + 2), '[&?]'), lambda p: split_part(p, '=', 1)),
            lambda n: n <> '')) AS ns
    FROM recovered
)
SELECT ts::DATE AS day, unnest(ns) AS param, count(*) AS requests FROM names GROUP BY 1, 2
