WITH levels AS (
    SELECT run_id, raw_id, TRY_CAST(regexp_extract(grp, '^([0-9]{1,9})k_', 1) AS INTEGER) AS read_level,
        sum(covered) / count(*) / 1e9 AS mean
    FROM (SELECT *, @billionths(coverage) AS covered FROM @lines(aligned_metrics))
    WHERE covered IS NOT NULL GROUP BY ALL
)
SELECT low.read_level AS low_level, high.read_level AS high_level, count(*) AS pairs, avg(low.mean) AS low_coverage,
    avg(high.mean) AS high_coverage, count(*) FILTER (low.mean < 90 AND high.mean >= 90) AS rescued
FROM levels AS low JOIN levels AS high USING (run_id, raw_id)
WHERE low.read_level < high.read_level GROUP BY ALL
