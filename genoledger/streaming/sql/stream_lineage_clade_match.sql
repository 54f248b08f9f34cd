SELECT run_id, grp, raw_id, lineage, clade, a.modified_at AS lineage_at, b.modified_at AS clade_at
FROM @lines(lineage_calls) AS a JOIN @lines(clade_calls) AS b USING (run_id, grp, raw_id)
WHERE raw_id NOT IN ('NC_045512.2', 'NC_045512.2_v4')
    AND b.modified_at BETWEEN a.modified_at - INTERVAL 7 DAYS AND a.modified_at + INTERVAL 7 DAYS
