SELECT lineage, clade, count(*) AS samples, count(*) / sum(count(*)) OVER (PARTITION BY lineage) AS share,
    row_number() OVER (PARTITION BY lineage ORDER BY count(*) DESC, clade) = 1 AS usual
FROM sample_lineages JOIN current_clade_calls USING (sample_id)
WHERE clade IS NOT NULL GROUP BY lineage, clade
