-- Registered links per target host.
SELECT nullif(lower(regexp_extract(
        CASE WHEN regexp_matches(long_link, '^[A-Za-z][A-Za-z0-9+.-]*://') THEN long_link ELSE 'http://' || long_link END,
        '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)', 1)), '') AS host, count(*) AS links,
    count(*) FILTER (WHERE regexp_matches(long_link, '^https?://')) AS legacy_links,
    min(op_time) AS first_op_time, max(op_time) AS last_op_time
FROM link_mapping GROUP BY 1
