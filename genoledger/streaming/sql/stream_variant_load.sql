SELECT record[1] AS run_id, record[2] AS grp, record[3] AS raw_id, attr_id, count(*) AS cells,
    count(attr_val) AS filled_cells, min(attr_val) AS lowest, max(attr_val) AS highest
FROM unnumbered_call_cells GROUP BY ALL
