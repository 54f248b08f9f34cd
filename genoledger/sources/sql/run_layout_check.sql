WITH folders AS (
    SELECT part[3] AS run_id, part[5] AS grp, part[6] AS folder, list(kind) AS kinds,
        count(*) FILTER (kind = 'variants') AS variant_files,
        count(*) FILTER (kind IN ('lineage', 'clade') AND NOT chosen) AS spare_files,
        count(*) FILTER (size_bytes = 0) AS empty_files
    FROM listed_files WHERE in_folder GROUP BY 1, 2, 3
), needs AS (
    SELECT *, IF(run_id IN (SELECT run_id FROM listed_files WHERE kind = 'study'),
        ['cleaning', 'aligned', 'snp'], ['cleaning', 'aligned', 'snp', 'lineage', 'clade']) AS required
    FROM folders
), gaps AS (
    SELECT *, coalesce(array_to_string([k FOR k IN required IF NOT list_contains(kinds, k)], ','), '') AS lacking
    FROM needs
)
SELECT run_id, grp, folder, lacking, variant_files, spare_files, empty_files,
    bool_and(lacking = '') OVER (PARTITION BY run_id) AS run_complete
FROM gaps
