SELECT store_name, attr_id, count(DISTINCT file_id) AS loads, count(DISTINCT [file_id, row_id]) AS records,
    count(*) AS cells, count(attr_val) AS filled_cells, count(@number(attr_val)) AS number_cells,
    count(@date(attr_val)) AS date_cells, CAST(max(length(attr_val)) AS INTEGER) AS longest,
    CASE WHEN filled_cells = 0 THEN 'empty' WHEN number_cells = filled_cells THEN 'number'
        WHEN date_cells = filled_cells THEN 'date' ELSE 'text' END AS value_type
FROM stored_cells GROUP BY store_name, attr_id
