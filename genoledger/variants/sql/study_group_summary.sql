SELECT run_id, study_group, rx_status, count(*) AS samples, count(DISTINCT animal_id) AS animals,
    count(fixed) AS called_samples, avg(len(fixed)) AS mean_consensus, avg(len(minor)) AS mean_minor
FROM study_samples GROUP BY ALL
