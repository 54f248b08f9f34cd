SELECT sample_a, sample_b, distance, CAST(abs(a.collected - b.collected) AS INTEGER) AS days_apart,
    a.military_installation = b.military_installation AS same_installation
FROM genome_links
LEFT JOIN current_metadata AS a ON a.sample_id = sample_a
LEFT JOIN current_metadata AS b ON b.sample_id = sample_b
WHERE sample_a < sample_b
