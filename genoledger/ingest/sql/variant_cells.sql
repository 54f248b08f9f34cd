SELECT CAST(1 AS BIGINT) AS file_id,
    dense_rank() OVER (ORDER BY record) + dense_rank() OVER (ORDER BY record[1:2]) AS row_id, rec_no, attr_id, attr_val
FROM unnumbered_call_cells
