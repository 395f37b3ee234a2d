-- Outcome of every distinct dump line when merged into the registry.
WITH lines AS (SELECT DISTINCT * FROM mapping_dump),
parsed AS (
    SELECT entry AS raw_entry,
        CASE WHEN regexp_matches(trim(entry), '^[0-9]+$') THEN TRY_CAST(trim(entry) AS BIGINT) END AS p_entry,
        long_link, short_link_ID,
        CASE WHEN regexp_matches(trim(op_time), '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
             THEN TRY_STRPTIME(trim(op_time), '%Y-%m-%d %H:%M:%S') END AS p_op_time,
        entry_source_ip
    FROM lines
),
fmt AS (
    SELECT *, CASE WHEN p_entry IS NULL THEN 'bad_entry'
        WHEN p_op_time IS NULL THEN 'bad_op_time'
        WHEN long_link IS NULL OR long_link = '' OR length(long_link) > 500 THEN 'bad_long_link'
        WHEN NOT coalesce(regexp_matches(short_link_ID, '^[a-zA-Z0-9]{6}$'), false) THEN 'bad_short_link_ID'
        WHEN NOT coalesce(regexp_matches(entry_source_ip, '^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}$'), false) THEN 'bad_entry_source_ip' END AS fmt
    FROM parsed
),
pres AS (
    SELECT f.*, EXISTS (SELECT 1 FROM link_mapping m WHERE m.entry = f.p_entry AND m.long_link = f.long_link
        AND m.short_link_ID = f.short_link_ID AND m.op_time = f.p_op_time AND m.entry_source_ip = f.entry_source_ip) AS present
    FROM fmt f
),
cand AS (SELECT * FROM pres WHERE fmt IS NULL AND NOT present),
clash AS (
    SELECT c.*, (
        c.p_entry IN (SELECT entry FROM link_mapping)
        OR lower(c.long_link) IN (SELECT lower(long_link) FROM link_mapping)
        OR lower(c.short_link_ID) IN (SELECT lower(short_link_ID) FROM link_mapping)
        OR (SELECT count(*) FROM cand o WHERE o.p_entry = c.p_entry) > 1
        OR (SELECT count(*) FROM cand o WHERE lower(o.long_link) = lower(c.long_link)) > 1
        OR (SELECT count(*) FROM cand o WHERE lower(o.short_link_ID) = lower(c.short_link_ID)) > 1
    ) AS conflict FROM cand c
)
SELECT p.p_entry AS entry, p.long_link, p.short_link_ID, p.p_op_time AS op_time, p.entry_source_ip,
    CASE WHEN p.fmt IS NOT NULL THEN p.fmt WHEN p.present THEN 'present'
         WHEN k.conflict THEN 'conflict' ELSE 'imported' END AS outcome
FROM pres p LEFT JOIN clash k ON k.raw_entry IS NOT DISTINCT FROM p.raw_entry
    AND k.long_link IS NOT DISTINCT FROM p.long_link AND k.short_link_ID IS NOT DISTINCT FROM p.short_link_ID
    AND k.p_op_time IS NOT DISTINCT FROM p.p_op_time AND k.entry_source_ip IS NOT DISTINCT FROM p.entry_source_ip
