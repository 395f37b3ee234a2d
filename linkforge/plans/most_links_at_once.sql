-- The most links that each owner held at one moment.
WITH terms AS (SELECT DISTINCT * FROM link_terms),
held AS (
  SELECT entry, owner, set_at, least(expires_at, lead(set_at) OVER (PARTITION BY entry ORDER BY set_at)) AS until
  FROM terms
),
owned AS (
  SELECT * FROM held
  WHERE owner IS NOT NULL AND (until IS NULL OR until > set_at) AND entry IN (SELECT entry FROM link_mapping)
),
moments AS (
  SELECT owner, moment, sum(change) AS change
  FROM (SELECT owner, set_at AS moment, 1 AS change FROM owned UNION ALL SELECT owner, until, -1 FROM owned WHERE until IS NOT NULL)
  GROUP BY owner, moment
),
running AS (SELECT owner, moment, sum(change) OVER (PARTITION BY owner ORDER BY moment) AS links FROM moments),
peaks AS (SELECT owner, max(links)::BIGINT AS peak_links, arg_max(moment, (links, -epoch_us(moment))) AS peak_from FROM running GROUP BY owner),
totals AS (SELECT owner, count(DISTINCT entry) AS links FROM owned GROUP BY owner)
SELECT owner, links, peak_links, peak_from FROM totals JOIN peaks USING (owner)
