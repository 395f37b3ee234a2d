-- Plain and secure redirect location of every registry row.
SELECT entry, short_link_ID,
    'http://' || regexp_replace(long_link, '^(?i)https?://', '') AS location_http,
    'https://' || regexp_replace(long_link, '^(?i)https?://', '') AS location_https
FROM link_mapping
