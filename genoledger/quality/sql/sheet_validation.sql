WITH both_sheets AS (
    SELECT 'metadata_sheet' AS sheet, * FROM @lines(metadata_sheet)
    UNION ALL BY NAME SELECT 'assigned_sheet' AS sheet, * FROM @lines(assigned_sheet)
), cells AS (
    SELECT * FROM both_sheets UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (sheet, line_no))))
)
SELECT *, 'no_id' AS problem FROM cells WHERE column_name = 'sample_id' AND coalesce(@sheet_id(cell), '') = ''
UNION ALL SELECT *, 'altered_id' FROM cells WHERE column_name = 'sample_id' AND @sheet_id(cell) NOT IN ('', cell)
UNION ALL SELECT *, 'repeated_id' FROM cells WHERE column_name = 'sample_id' AND @sheet_id(cell) != ''
    QUALIFY row_number() OVER (PARTITION BY sheet, @sheet_id(cell) ORDER BY line_no) > 1
UNION ALL SELECT *, 'bad_date' FROM cells WHERE column_name LIKE '%date%' AND cell IS NOT NULL AND @date(cell) IS NULL
UNION ALL SELECT *, 'bad_number' FROM cells
    WHERE column_name IN ('age', 'ct_value') AND cell IS NOT NULL AND @number(cell) IS NULL
UNION ALL SELECT *, 'out_of_range' FROM cells WHERE column_name = 'age' AND @number(cell) NOT BETWEEN 0 AND 120
UNION ALL SELECT later.*, 'too_early' FROM cells AS later JOIN cells AS earlier USING (sheet, line_no)
    WHERE @date(later.cell) < @date(earlier.cell) AND [earlier.column_name, later.column_name] IN (
        ['date_arrived', 'sequencing_date'], ['sequencing_date', 'analysis_date'],
        ['first_vaccination_date', 'second_vaccination_date'])
