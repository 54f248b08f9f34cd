WITH dates AS (
    SELECT collected, @date(date_arrived) AS arrived, @date(sequencing_date) AS sequenced,
        @date(analysis_date) AS analysed
    FROM current_assignments LEFT JOIN current_metadata USING (sample_id)
), durations AS (
    SELECT CAST(date_trunc('month', analysed) AS DATE) AS month_start,
        unnest(['transport', 'queue', 'analysis', 'total']) AS stage,
        unnest([arrived - collected, sequenced - arrived, analysed - sequenced, analysed - collected]) AS taken
    FROM dates WHERE analysed IS NOT NULL
)
SELECT month_start, stage, count(*) AS samples, avg(taken) AS mean_days,
    CAST(list(taken ORDER BY taken)[(count(*) + 1) // 2] AS INTEGER) AS median_days,
    CAST(list(taken ORDER BY taken)[(9 * count(*) + 9) // 10] AS INTEGER) AS p90_days
FROM durations WHERE taken >= 0 GROUP BY ALL
