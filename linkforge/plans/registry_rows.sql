-- The registry's rows with the declared columns.
SELECT entry, long_link, short_link_ID, op_time, entry_source_ip FROM link_mapping
