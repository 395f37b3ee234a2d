-- Periods of equal DNS answers for each host.
WITH answers AS (
  SELECT lower(host) AS host, asked_at,
    coalesce(list_sort(list(DISTINCT ip) FILTER (regexp_full_match(ip, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.|$)){4}') AND ip NOT LIKE '%.')), []) AS addresses
  FROM host_lookups GROUP BY ALL
),
marked AS (
  SELECT *, lag(addresses) OVER w IS DISTINCT FROM addresses AS changed FROM answers WINDOW w AS (PARTITION BY host ORDER BY asked_at)
),
numbered AS (SELECT *, sum(changed::INT) OVER (PARTITION BY host ORDER BY asked_at) AS period FROM marked),
runs AS (SELECT host, period, min(asked_at) AS valid_from, any_value(addresses) AS addresses, count(*) AS lookups FROM numbered GROUP BY host, period)
SELECT host, valid_from, lead(valid_from) OVER (PARTITION BY host ORDER BY valid_from) AS valid_to, addresses, lookups FROM runs
