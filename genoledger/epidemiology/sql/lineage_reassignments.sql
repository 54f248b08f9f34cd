SELECT later.sample_id,
    CAST(row_number() OVER (PARTITION BY later.sample_id ORDER BY later.age DESC) AS INTEGER) AS change_no,
    later.modified_at AS changed_at, earlier.lineage AS old_lineage, later.lineage AS new_lineage,
    earlier.pangolin_version AS old_version, later.pangolin_version AS new_version,
    CASE WHEN prefix(later.lineage, earlier.lineage || '.') THEN 'refined'
        WHEN prefix(earlier.lineage, later.lineage || '.') THEN 'coarsened' ELSE 'moved' END AS change_type
FROM (SELECT * FROM sample_lineage_calls WHERE lineage != 'None') AS later
ASOF JOIN (SELECT * FROM sample_lineage_calls WHERE lineage != 'None') AS earlier
    ON later.sample_id = earlier.sample_id AND later.age < earlier.age
WHERE later.lineage != earlier.lineage
