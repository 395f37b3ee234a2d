-- New registry rows per day with a running total.
SELECT day, new_links, legacy_links, sum(new_links) OVER (ORDER BY day) AS cumulative_links FROM (
    SELECT op_time::DATE AS day, count(*) AS new_links,
        count(*) FILTER (WHERE regexp_matches(long_link, '^https?://')) AS legacy_links
    FROM link_mapping GROUP BY 1
)
