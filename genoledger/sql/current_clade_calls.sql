-- Each sample's newest clade line.
SELECT *, @core_id(raw_id) AS sample_id
FROM @lines(clade_calls)
WHERE contains(raw_id, '_') AND raw_id NOT IN ('NC_045512.2', 'NC_045512.2_v4')
QUALIFY row_number() OVER (
    PARTITION BY sample_id ORDER BY (modified_at, run_id, grp, folder, file_name, line_no) DESC) = 1
