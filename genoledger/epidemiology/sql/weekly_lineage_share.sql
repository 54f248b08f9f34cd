WITH weeks AS (
    SELECT CAST(date_trunc('week', collected) AS DATE) AS week_start, lineage, count(*) AS samples
    FROM dated_sample_lineages GROUP BY ALL
)
SELECT *, samples / sum(samples) OVER (PARTITION BY week_start) AS share,
    sum(samples) OVER (PARTITION BY lineage ORDER BY week_start RANGE INTERVAL 21 DAYS PRECEDING)
        / sum(samples) OVER (ORDER BY week_start RANGE INTERVAL 21 DAYS PRECEDING) AS share_four_weeks
FROM weeks
