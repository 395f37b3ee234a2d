-- Every (entry, violation) breach of the registry's constraints.
SELECT DISTINCT entry, violation FROM (
    SELECT entry, 'null_entry' AS violation FROM link_mapping WHERE entry IS NULL
    UNION ALL SELECT entry, 'null_long_link' FROM link_mapping WHERE long_link IS NULL
    UNION ALL SELECT entry, 'null_short_link_ID' FROM link_mapping WHERE short_link_ID IS NULL
    UNION ALL SELECT entry, 'null_op_time' FROM link_mapping WHERE op_time IS NULL
    UNION ALL SELECT entry, 'null_entry_source_ip' FROM link_mapping WHERE entry_source_ip IS NULL
    UNION ALL SELECT entry, 'too_long_long_link' FROM link_mapping WHERE length(long_link) > 500
    UNION ALL SELECT entry, 'too_long_short_link_ID' FROM link_mapping WHERE length(short_link_ID) > 6
    UNION ALL SELECT entry, 'too_long_entry_source_ip' FROM link_mapping WHERE length(entry_source_ip) > 15
    UNION ALL SELECT entry, 'duplicate_link' FROM link_mapping
        WHERE lower(long_link) IN (SELECT lower(long_link) FROM link_mapping GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT entry, 'duplicate_code' FROM link_mapping
        WHERE lower(short_link_ID) IN (SELECT lower(short_link_ID) FROM link_mapping GROUP BY 1 HAVING count(*) > 1)
)
