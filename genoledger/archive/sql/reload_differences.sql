WITH entries AS (
    SELECT file_id, row_id, attr_id, string_agg(attr_val, ',' ORDER BY attr_val) AS entry
    FROM (SELECT * REPLACE (IF(attr_id = 'PATH', 'FASTA_PATH', attr_id) AS attr_id) FROM stored_cells)
    WHERE store_name = 'analysis' GROUP BY ALL
), per_load AS (
    SELECT cgs_number, file_id, sample_id, attr_id, string_agg(DISTINCT entry, ',' ORDER BY entry) AS shown
    FROM entries JOIN analysis_pivot USING (file_id, row_id) GROUP BY ALL
), loads AS (
    SELECT DISTINCT attr_val AS cgs_number, min(file_id) OVER (PARTITION BY attr_val) AS base_load,
        file_id AS other_load
    FROM stored_cells WHERE store_name = 'analysis' AND attr_id = 'CGS_Number'
), compared AS (
    SELECT cgs_number, base_load, other_load, sample_id, attr_id,
        max(shown) FILTER (file_id = base_load) IS DISTINCT FROM max(shown) FILTER (file_id = other_load) AS differs
    FROM loads JOIN per_load USING (cgs_number)
    WHERE base_load != other_load AND file_id IN (base_load, other_load) GROUP BY ALL
)
SELECT * EXCLUDE (attr_id, differs), string_agg(attr_id, ',' ORDER BY attr_id) FILTER (differs) AS differing
FROM compared GROUP BY ALL
