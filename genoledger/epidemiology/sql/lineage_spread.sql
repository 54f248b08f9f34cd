WITH states AS (
    SELECT lineage, coalesce(state_code_if_conus, 'abroad') AS state_code, count(*) AS samples,
        min(collected) AS first_date, max(collected) AS last_date,
        first(sample_id ORDER BY collected, sample_id) AS first_sample
    FROM dated_sample_lineages GROUP BY ALL
)
SELECT *, CAST(first_date - min(first_date) OVER (PARTITION BY lineage) AS INTEGER) AS days_behind,
    CAST(rank() OVER (PARTITION BY lineage ORDER BY first_date) AS INTEGER) AS arrival_rank
FROM states
