WITH results AS (
    SELECT * FROM analysis_pivot WHERE cgs_number IS NOT NULL AND sample_id IS NOT NULL
), entries AS (
    SELECT file_id, row_id, attr_id, string_agg(attr_val, ',' ORDER BY attr_val) AS entry
    FROM stored_cells WHERE store_name = 'metadata' AND attr_id NOT IN ('TIMESTAMP', 'FileName') GROUP BY ALL
), shown AS (
    SELECT cgs_number, sample_id, 'analysis' AS store_name, 'Lineage' AS attr_id, lineage AS entry FROM results
    UNION SELECT cgs_number, sample_id, 'analysis', 'clade', clade FROM results
    UNION SELECT cgs_number, sample_id, 'metadata', entries.attr_id, entries.entry
    FROM entries JOIN entries AS ids USING (file_id, row_id)
    JOIN results ON ids.attr_id = 'SAMPLE_ID' AND ids.entry = sample_id
)
SELECT cgs_number, sample_id, store_name, attr_id, CAST(count(*) AS INTEGER) AS value_count,
    list(entry ORDER BY entry) AS value_list
FROM shown WHERE entry IS NOT NULL GROUP BY ALL HAVING count(*) > 1
