SELECT run_id, grp, folder, CAST(count(*) AS INTEGER) AS kinds, min(arrived) AS first_at,
    IF(kinds = 5, max(arrived), NULL) AS ready_at, (epoch_us(ready_at) - epoch_us(first_at)) // 1000000 AS wait_seconds
FROM (SELECT run_id, grp, folder, kind, min(modified_at) AS arrived FROM listed_files WHERE of_tool GROUP BY ALL)
GROUP BY run_id, grp, folder
