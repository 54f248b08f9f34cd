SELECT CAST(modified_at AS DATE) AS call_day, feature, count(*) AS calls,
    count(*) FILTER (NOT consensus) AS minor_calls, count(*) - count(consensus) AS unreadable_calls,
    avg(@number(read_depth)) AS mean_depth
FROM sample_variant_calls GROUP BY ALL
