-- The lines of per-sample variant files.
SELECT *, @core_id(raw_id) AS sample_id, @number(freq) >= 50 AS consensus,
    IF(base_pos IS NOT NULL AND snp IS NOT NULL, [base_pos, snp], NULL) AS variant
FROM (SELECT *, left(file_name, -4) AS raw_id FROM @lines(variant_calls))
WHERE suffix(file_name, '.snp') AND NOT suffix(file_name, 'snpSummary.snp')
