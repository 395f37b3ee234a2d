-- Smallest valid IPv4 answer per case-free host.
SELECT lower(host) AS host, min(ip) AS ip FROM host_addresses WHERE regexp_matches(ip, '^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}$') GROUP BY 1
