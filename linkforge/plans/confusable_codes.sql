-- Registry rows whose code differs from another code only in letter case, or in one character.
WITH keyed AS (
    SELECT entry, short_link_ID, lower(short_link_ID) AS k FROM link_mapping WHERE short_link_ID IS NOT NULL
),
same_key AS (SELECT k, count(*) AS same FROM keyed GROUP BY k),
exact AS (SELECT short_link_ID, count(*) AS exact FROM keyed GROUP BY short_link_ID),
masked AS (
    SELECT entry, k, substr(k, 1, i - 1) || chr(0) || substr(k, i + 1) || '|' || i::VARCHAR AS mask
    FROM keyed, range(1, greatest(length(k), 1) + 1) AS r(i)
),
per_mask AS (SELECT mask, count(*) AS sharing FROM masked GROUP BY mask),
neighbours AS (
    SELECT m.entry, sum(p.sharing - s.same) AS one_char_neighbours
    FROM masked m JOIN per_mask p USING (mask) JOIN same_key s USING (k)
    GROUP BY m.entry
)
SELECT k.entry, k.short_link_ID, (s.same - e.exact) AS case_twins, n.one_char_neighbours::BIGINT AS one_char_neighbours
FROM keyed k JOIN same_key s USING (k) JOIN exact e USING (short_link_ID) JOIN neighbours n USING (entry)
WHERE (s.same - e.exact) > 0 OR n.one_char_neighbours > 0
