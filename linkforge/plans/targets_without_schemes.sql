-- Registry rows with their target less its scheme, and the row that goes on storing the target.
WITH stripped AS (SELECT *, regexp_replace(long_link, '^https?://', '') AS target FROM link_mapping)
SELECT entry, short_link_ID, target AS long_link,
  coalesce(min(entry) FILTER (long_link NOT LIKE 'http://%' AND long_link NOT LIKE 'https://%') OVER same, min(entry) OVER same) AS main_entry
FROM stripped WINDOW same AS (PARTITION BY lower(target))
