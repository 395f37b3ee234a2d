-- Dump lines paired with the registry rows they clash with.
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
usable AS (
    SELECT * FROM parsed p WHERE p_entry IS NOT NULL AND p_op_time IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM link_mapping m WHERE m.entry = p.p_entry AND m.long_link = p.long_link
        AND m.short_link_ID = p.short_link_ID AND m.op_time = p.p_op_time AND m.entry_source_ip = p.entry_source_ip)
)
SELECT u.raw_entry AS dump_entry, u.long_link AS dump_long_link, u.short_link_ID AS dump_short_link_ID,
    'entry' AS kind, m.entry AS registry_entry FROM usable u JOIN link_mapping m ON m.entry = u.p_entry
UNION ALL
SELECT u.raw_entry, u.long_link, u.short_link_ID, 'link', m.entry
FROM usable u JOIN link_mapping m ON lower(m.long_link) = lower(u.long_link)
UNION ALL
SELECT u.raw_entry, u.long_link, u.short_link_ID, 'code', m.entry
FROM usable u JOIN link_mapping m ON lower(m.short_link_ID) = lower(u.short_link_ID)
