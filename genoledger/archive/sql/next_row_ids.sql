SELECT file_id, coalesce(max(row_id) FILTER (store_name = 'analysis') + 1, 1) AS next_analysis_row_id,
    coalesce(max(row_id) FILTER (store_name = 'variants') + 1, 1) AS next_variants_row_id
FROM stored_cells GROUP BY ALL
