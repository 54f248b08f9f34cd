WITH gaps AS (
    SELECT *, epoch_us(modified_at) - lag(epoch_us(modified_at)) OVER (PARTITION BY run_id ORDER BY modified_at) AS gap
    FROM listed_files WHERE run_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 6 * 3600 * 1e6) OVER (PARTITION BY run_id ORDER BY modified_at) AS burst FROM gaps
)
SELECT run_id, min(modified_at) AS started_at, max(modified_at) AS ended_at, count(*) AS files,
    CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM numbered GROUP BY run_id, burst
