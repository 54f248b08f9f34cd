WITH given AS (
    SELECT 'cleaning_metrics' AS source_table, raw_id AS given_id FROM @lines(cleaning_metrics)
    UNION ALL SELECT 'aligned_metrics', raw_id FROM @lines(aligned_metrics)
    UNION ALL SELECT 'snp_metrics', raw_id FROM @lines(snp_metrics)
    UNION ALL SELECT 'lineage_calls', raw_id FROM @lines(lineage_calls)
    UNION ALL SELECT 'clade_calls', raw_id FROM @lines(clade_calls)
    UNION ALL SELECT 'variant_calls', raw_id FROM sample_variant_calls
    UNION ALL SELECT 'metadata_sheet', sample_id FROM @lines(metadata_sheet)
    UNION ALL SELECT 'assigned_sheet', sample_id FROM @lines(assigned_sheet)
    UNION ALL SELECT 'study_sheet', sample_id FROM @lines(study_sheet)
)
SELECT source_table, given_id, IF(suffix(source_table, 'sheet'), @sheet_id(given_id), @core_id(given_id)) AS sample_id,
    count(*) AS lines, coalesce(regexp_full_match(sample_id, '[A-Za-z0-9_]+'), false) AS matchable
FROM given WHERE given_id IS NOT NULL GROUP BY source_table, given_id
