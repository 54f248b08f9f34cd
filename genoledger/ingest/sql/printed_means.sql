-- Each result's mean of each alignment column that is all numbers in its folder, rounded in whole numbers.
WITH cells AS (
    SELECT run_id, grp, folder, raw_id, measure, @billionths(cell) AS amount,
        bool_or(amount IS NULL) OVER (PARTITION BY run_id, grp, folder, measure) AS is_text
    FROM @lines(aligned_metrics) UNPIVOT (cell FOR measure IN (coverage, average_depth))
), means AS (
    SELECT run_id, grp, folder, raw_id, measure, sum(amount) / count(*) / 1e9 AS mean,
        (2 * abs(sum(amount)) + 1000 * count(*)) // (2000 * count(*)) AS millionths
    FROM cells WHERE NOT is_text GROUP BY 1, 2, 3, 4, 5
), texts AS (
    SELECT *, IF(mean < 0 AND millionths > 0, '-', '') || millionths // 1000000 || '.'
        || coalesce(nullif(rtrim(lpad(CAST(millionths % 1000000 AS VARCHAR), 6, '0'), '0'), ''), '0') AS printed
    FROM means
)
SELECT run_id, grp, folder, raw_id,
    max(mean) FILTER (measure = 'coverage') AS coverage,
    max(mean) FILTER (measure = 'average_depth') AS average_depth,
    max(printed) FILTER (measure = 'coverage') AS printed_coverage,
    max(printed) FILTER (measure = 'average_depth') AS printed_depth
FROM texts GROUP BY ALL
