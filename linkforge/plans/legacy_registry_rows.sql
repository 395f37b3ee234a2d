-- Registry rows stored with a scheme and their scheme-less twin.
WITH legacy AS (
    SELECT entry, long_link, regexp_replace(long_link, '^https?://', '') AS stripped
    FROM link_mapping WHERE regexp_matches(long_link, '^https?://')
)
SELECT l.entry, l.long_link, l.stripped, o.entry IS NOT NULL AS also_registered,
    o.entry AS other_entry, o.short_link_ID AS other_code
FROM legacy l LEFT JOIN link_mapping o ON lower(o.long_link) = lower(l.stripped)
