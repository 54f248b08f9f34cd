WITH states AS (
    SELECT file_name, sample_id, attr_id, stamp, string_agg(DISTINCT attr_val, ',' ORDER BY attr_val) AS state
    FROM placed_sheet_records JOIN sheet_content_cells USING (file_id, row_id) GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, sample_id, attr_id ORDER BY stamp)
        - row_number() OVER (PARTITION BY file_name, sample_id, attr_id, state ORDER BY stamp) AS island
    FROM states
)
SELECT file_name, sample_id, attr_id, min(stamp) AS valid_from,
    lead(min(stamp)) OVER (PARTITION BY file_name, sample_id, attr_id ORDER BY min(stamp)) AS valid_to,
    state AS attr_val, count(*) AS snapshots
FROM islands GROUP BY file_name, sample_id, attr_id, state, island
