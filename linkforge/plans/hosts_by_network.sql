-- Hosts that share addresses, directly or through others, with their registered links.
WITH RECURSIVE linked AS (
  SELECT nullif(lower(regexp_extract(
      CASE WHEN regexp_matches(long_link, '^[A-Za-z][A-Za-z0-9+.-]*://') THEN long_link ELSE 'http://' || long_link END,
      '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)', 1)), '') AS host, count(*) AS links
  FROM link_mapping GROUP BY 1
),
given AS (
  SELECT lower(host) AS host, ip FROM host_addresses UNION SELECT lower(host), ip FROM host_lookups UNION SELECT host, host FROM linked
),
answers AS (
  SELECT * FROM given
  WHERE regexp_full_match(ip, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.|$)){4}') AND ip NOT LIKE '%.'
),
pairs AS MATERIALIZED (SELECT DISTINCT a.host, b.host AS other FROM answers a JOIN answers b USING (ip)),
reached AS (SELECT host, other FROM pairs UNION SELECT r.host, p.other FROM reached r JOIN pairs p ON p.host = r.other),
members AS (
  SELECT host, min(other) AS network, coalesce(any_value(links), 0) AS links FROM reached LEFT JOIN linked USING (host) GROUP BY host
)
SELECT host, network, count(*) OVER same AS network_hosts, links, (sum(links) OVER same)::BIGINT AS network_links
FROM members WINDOW same AS (PARTITION BY network)
