WITH called AS (
    SELECT file_id, @core_id(raw_id) AS sample_id, base_pos, snp, @number(freq) AS share FROM variant_calls_restore
), carried AS (
    SELECT cgs_number, sample_id, base_pos, snp, max(share) AS freq, count(DISTINCT file_id) AS loads
    FROM called LEFT JOIN (SELECT * FROM analysis_pivot WHERE cgs_number IS NOT NULL) USING (file_id, sample_id)
    WHERE sample_id || base_pos || snp || share IS NOT NULL GROUP BY ALL
), newest AS (
    SELECT sample_id, sample_collection_date, military_installation, state_code_if_conus
    FROM placed_sheet_records JOIN surveillance_metadata_pivot USING (file_id, row_id, sample_id)
    WHERE file_name = 'Metadata.csv'
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY stamp DESC, file_id DESC, row_id DESC) = 1
)
SELECT * FROM carried
LEFT JOIN (SELECT cgs_number, sample_id, lineage, clade FROM surveillance_rows) USING (cgs_number, sample_id)
LEFT JOIN newest USING (sample_id)
