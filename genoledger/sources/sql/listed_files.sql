-- The listing with each file's kind and place, worked out from the segments of its path.
WITH cut AS (
    SELECT *, string_split(file_path, '/') AS part, len(part) AS depth, part[-1] AS file_name,
        part[1] = '' AND NOT list_contains(part[2:-2], '') AS rooted,
        depth >= 7 AND part[1] = '' AND NOT list_contains(part[2:6], '') AND part[4] = 'analyzed_data' AS in_folder
    FROM run_files
), named AS (
    SELECT *, CASE
        WHEN NOT rooted THEN 'other'
        WHEN in_folder AND part[7:] = ['_metrics', '01_Cleaning.met'] THEN 'cleaning'
        WHEN in_folder AND part[7:] = ['_metrics', '02_Aligned.met'] THEN 'aligned'
        WHEN in_folder AND part[7:] = ['_metrics', '03_SNP_Table.met'] THEN 'snp'
        WHEN in_folder AND depth = 8 AND part[7] = '_snps' AND suffix(file_name, 'snpSummary.snp') THEN 'summary'
        WHEN in_folder AND depth = 8 AND part[7] = '_snps' AND suffix(file_name, '.snp') THEN 'variants'
        WHEN in_folder AND depth = 7 AND prefix(file_name, 'results') THEN 'lineage'
        WHEN in_folder AND depth = 7 AND prefix(file_name, 'nextclade') THEN 'clade'
        WHEN in_folder AND depth = 7 AND suffix(file_name, '.gb') THEN 'genbank'
        WHEN depth = 8 AND part[4] = 'Analyzed_data' AND part[7] = '_genomes' AND file_name LIKE 'S%.fasta' THEN 'fasta'
        WHEN part[3:] = ['_Metadata', 'Metadata.csv'] THEN 'metadata'
        WHEN part[3:] = ['_Assigned', 'Assigned_samples.csv'] THEN 'assigned'
        WHEN part[4:] = ['override.txt'] THEN 'study'
        ELSE 'other' END AS kind
    FROM cut
)
SELECT *,
    IF(kind IN ('metadata', 'assigned', 'other'), NULL, part[3]) AS run_id,
    IF(kind IN ('metadata', 'assigned', 'other', 'study'), NULL, part[5]) AS grp,
    IF(kind IN ('metadata', 'assigned', 'other', 'study'), NULL, part[6]) AS folder,
    kind IN ('cleaning', 'aligned', 'snp', 'lineage', 'clade') AS of_tool,
    of_tool AND file_path = min(file_path) OVER (PARTITION BY kind, part[3], part[5], part[6]) AS chosen
FROM named
