WITH seen_samples AS (
    SELECT * FROM measured_samples
    UNION SELECT run_id, sample_id FROM sample_lineage_calls
    UNION SELECT run_id, @core_id(raw_id) FROM clade_calls
    WHERE contains(raw_id, '_') AND raw_id NOT IN ('NC_045512.2', 'NC_045512.2_v4')
), filed AS (
    SELECT * FROM measured_samples INTERSECT SELECT run_id, sample_id FROM fasta_manifest WHERE used
), typed AS (
    SELECT * FROM filed INTERSECT SELECT run_id, sample_id FROM sample_lineage_calls WHERE lineage != 'None'
)
SELECT run_id, count(*) AS seen,
    (SELECT count(*) FROM measured_samples WHERE run_id = run.run_id) AS measured,
    (SELECT count(*) FROM filed WHERE run_id = run.run_id) AS with_fasta,
    (SELECT count(*) FROM typed WHERE run_id = run.run_id) AS with_lineage,
    (SELECT count(*) FROM typed WHERE run_id = run.run_id AND sample_id IN (SELECT sheet_id FROM sheet_ids))
        AS with_sheet
FROM seen_samples AS run GROUP BY run_id
