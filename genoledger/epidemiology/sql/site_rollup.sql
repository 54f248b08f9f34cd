WITH levels AS (
    SELECT *, unnest([0, 1, 2, 3]) AS site_level
    FROM current_metadata LEFT JOIN sample_lineages USING (sample_id) WHERE sample_id != ''
)
SELECT site_level, IF(site_level >= 1, state_code_if_conus, NULL) AS state_code_if_conus,
    IF(site_level >= 2, military_installation, NULL) AS military_installation,
    IF(site_level >= 3, dmis_facility_name, NULL) AS dmis_facility_name,
    count(*) AS samples, count(lineage) AS typed_samples, count(DISTINCT lineage) AS lineages
FROM levels GROUP BY 1, 2, 3, 4
