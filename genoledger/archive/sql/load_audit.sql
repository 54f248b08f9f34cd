WITH records AS (
    SELECT store_name, file_id, row_id, count(*) > count(DISTINCT attr_id) AS has_repeats
    FROM stored_cells GROUP BY ALL
), loaded AS (
    SELECT DISTINCT file_id, attr_val AS run FROM stored_cells WHERE store_name = 'analysis' AND attr_id = 'CGS_Number'
)
SELECT file_id, count(*) FILTER (store_name = 'analysis') AS analysis_records,
    count(*) FILTER (store_name = 'metadata') AS metadata_records,
    count(*) FILTER (store_name = 'variants') AS variants_records,
    count(DISTINCT store_name) < 3 AS incomplete,
    (SELECT string_agg(run, ',' ORDER BY run) FROM loaded WHERE loaded.file_id = records.file_id) AS runs,
    (SELECT count(DISTINCT attr_val) FROM stored_cells AS cell
        WHERE cell.file_id = records.file_id AND cell.store_name = 'metadata' AND attr_id = 'TIMESTAMP') AS load_times,
    count(*) FILTER (store_name = 'metadata' AND has_repeats) AS merged_records,
    file_id IN (SELECT a.file_id FROM loaded AS a JOIN loaded AS b ON a.run = b.run AND a.file_id != b.file_id)
        AS reloaded
FROM records GROUP BY file_id
