WITH stepped AS (
    SELECT *, list_position(['analysis', 'metadata', 'variants'], store_name) AS step FROM stored_cells
), marked AS (
    SELECT *, IF(step < lag(step) OVER (PARTITION BY file_id ORDER BY cell_id), cell_id, NULL) AS starts_at FROM stepped
), placed AS (
    SELECT *, max(starts_at) OVER (PARTITION BY file_id ORDER BY cell_id) AS load_start FROM marked
), renamed AS (
    SELECT *, IF(load_start IS NULL, file_id, max(file_id) OVER () + dense_rank() OVER (ORDER BY load_start)) AS new_id
    FROM placed
)
SELECT store_name, new_id AS file_id, row_id, min(file_id) AS old_file_id,
    string_agg(DISTINCT attr_val, ',' ORDER BY attr_val) FILTER (attr_id = 'SAMPLE_ID') AS sample_id,
    count(*) AS cells, min(cell_id) AS first_cell_id
FROM renamed GROUP BY store_name, new_id, row_id
