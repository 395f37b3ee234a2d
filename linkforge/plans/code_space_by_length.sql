-- Code-space usage per code length.
SELECT length(short_link_ID)::INTEGER AS code_length, count(*) AS codes,
    count(DISTINCT lower(short_link_ID)) AS distinct_codes_ci,
    pow(62.0, length(short_link_ID)) AS capacity_cs, pow(36.0, length(short_link_ID)) AS capacity_ci,
    count(DISTINCT lower(short_link_ID)) / pow(36.0, length(short_link_ID)) AS usage_ci
FROM link_mapping GROUP BY length(short_link_ID)
