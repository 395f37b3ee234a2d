-- Registry rows whose host no longer resolves or resolves elsewhere.
WITH dns AS (
    SELECT lower(host) AS host, min(ip) AS ip FROM host_addresses WHERE regexp_matches(ip, '^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}$') GROUP BY 1
),
h AS (SELECT entry, entry_source_ip, nullif(lower(regexp_extract(
        CASE WHEN regexp_matches(long_link, '^[A-Za-z][A-Za-z0-9+.-]*://') THEN long_link ELSE 'http://' || long_link END,
        '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)', 1)), '') AS host FROM link_mapping),
c AS (
    SELECT h.*, CASE WHEN regexp_matches(h.host, '^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}$') THEN h.host ELSE d.ip END AS current_ip
    FROM h LEFT JOIN dns d ON d.host = h.host
)
SELECT entry, host, entry_source_ip, current_ip,
    CASE WHEN current_ip IS NULL THEN 'unreachable' ELSE 'moved' END AS state
FROM c WHERE current_ip IS NULL OR current_ip <> entry_source_ip
