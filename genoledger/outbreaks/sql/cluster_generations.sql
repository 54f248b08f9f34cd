WITH RECURSIVE walks AS (
    SELECT index_sample AS sample_id, index_sample, 0 AS steps, cluster_size
    FROM (
        SELECT first(sample_id ORDER BY collected NULLS LAST, sample_id) AS index_sample, cluster_size
        FROM genome_clusters LEFT JOIN current_metadata USING (sample_id)
        WHERE cluster_size > 1 GROUP BY cluster_id, cluster_size)
    UNION
    SELECT sample_b, index_sample, steps + 1, cluster_size
    FROM walks JOIN genome_links ON sample_a = sample_id WHERE steps < cluster_size
), shortest AS (
    SELECT sample_id, index_sample, min(steps) AS generation FROM walks GROUP BY ALL
)
SELECT *, (
    SELECT min(sample_b) FROM genome_links JOIN shortest AS nearer ON nearer.sample_id = sample_b
    WHERE sample_a = shortest.sample_id AND nearer.generation = shortest.generation - 1) AS via_sample
FROM shortest
