SELECT store_name, file_id, row_id, min(minors.sample_id) AS erased_for, count(*) AS cells_before,
    IF(count(minors.sample_id) > 0, 0, count(*)) AS cells_after
FROM (SELECT *, IF(store_name = 'variants', @core_id(attr_val), attr_val) AS stored_id FROM stored_cells) AS cells
LEFT JOIN (
    SELECT sample_id FROM current_metadata WHERE sample_id != '' AND @number(age) >= 0 AND @number(age) < 18
) AS minors ON IF(attr_id = 'SAMPLE_ID', @sheet_id(stored_id), NULL) = minors.sample_id
GROUP BY store_name, file_id, row_id
