WITH usable AS (
    SELECT * FROM sample_variant_calls WHERE variant IS NOT NULL AND sample_id IS NOT NULL AND consensus IS NOT NULL
), carriers AS (
    SELECT base_pos, snp, count(*) FILTER (top >= 50) AS consensus_samples, count(*) FILTER (top < 50) AS minor_samples,
        avg(top) AS mean_freq
    FROM (SELECT base_pos, snp, sample_id, max(@number(freq)) AS top FROM usable GROUP BY ALL) GROUP BY ALL
)
SELECT * FROM (SELECT base_pos, snp, min(feature) AS feature, count(DISTINCT run_id) AS runs FROM usable GROUP BY ALL)
JOIN carriers USING (base_pos, snp)
