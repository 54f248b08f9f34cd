SELECT store_name, file_id, count(DISTINCT row_id) AS records, count(*) AS cells, count(attr_val) AS filled_cells,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM archive_load GROUP BY ALL
