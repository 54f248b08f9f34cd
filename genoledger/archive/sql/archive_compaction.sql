WITH records AS (
    SELECT store_name, file_id, row_id, count(*) AS cells,
        list([attr_id, attr_val] ORDER BY attr_id, attr_val) AS content
    FROM stored_cells GROUP BY ALL
)
SELECT store_name, file_id, row_id, cells, count(*) OVER (PARTITION BY store_name, content) AS copies
FROM records QUALIFY row_number() OVER (PARTITION BY store_name, content ORDER BY file_id, row_id) = 1
