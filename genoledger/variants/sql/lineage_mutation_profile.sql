WITH carried AS (
    SELECT *, count(DISTINCT sample_id) OVER (PARTITION BY lineage) AS inside,
        count(DISTINCT sample_id) OVER () - inside AS outside, count(*) OVER (PARTITION BY mutation) AS everywhere
    FROM protein_changes JOIN sample_lineages USING (sample_id)
)
SELECT lineage, mutation, count(*) AS carriers, carriers / inside AS prevalence,
    (everywhere - carriers) / nullif(outside, 0) AS prevalence_elsewhere, 4 * carriers >= 3 * inside AS characteristic
FROM carried GROUP BY lineage, mutation, inside, outside, everywhere
