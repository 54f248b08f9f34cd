WITH carried AS (
    SELECT *, count(*) OVER (PARTITION BY mutation) AS carriers, count(DISTINCT sample_id) OVER () AS samples
    FROM protein_changes
)
SELECT a.mutation AS mutation_a, b.mutation AS mutation_b, count(*) AS together, a.carriers AS carriers_a,
    b.carriers AS carriers_b, together * a.samples / (a.carriers * b.carriers) AS lift
FROM carried AS a JOIN carried AS b USING (sample_id) WHERE a.mutation < b.mutation
GROUP BY a.mutation, b.mutation, a.carriers, b.carriers, a.samples
HAVING together >= 2 AND 100 * together >= a.samples
