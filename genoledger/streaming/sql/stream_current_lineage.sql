SELECT sample_id, run_id, lineage, pangolin_version, modified_at, count(*) OVER (PARTITION BY sample_id) AS calls_seen
FROM sample_lineage_calls QUALIFY age = 1
