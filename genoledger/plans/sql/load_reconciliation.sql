SELECT store_name, file_id, IF(is_new, TIMESTAMP '2022-06-01 09:05:03', NULL) AS loaded_at,
    IF(is_new, count(*), NULL) AS receipt_cells, count(*) AS stored_cells, 0::BIGINT AS added_cells,
    IF(is_new, 'whole', 'imported') AS status
FROM (SELECT store_name, file_id, file_id NOT IN (SELECT file_id FROM stored_cells) AS is_new FROM archive_load)
GROUP BY store_name, file_id, is_new
