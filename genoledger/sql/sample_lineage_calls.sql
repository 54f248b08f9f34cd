-- Lineage lines that belong to a sample, numbered from its newest.
SELECT *, @core_id(raw_id) AS sample_id, row_number() OVER (
    PARTITION BY @core_id(raw_id) ORDER BY (modified_at, run_id, grp, folder, file_name, line_no) DESC) AS age
FROM @lines(lineage_calls)
WHERE contains(raw_id, '_') AND raw_id NOT IN ('NC_045512.2', 'NC_045512.2_v4')
