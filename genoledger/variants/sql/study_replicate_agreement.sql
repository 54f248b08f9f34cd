SELECT run_id, animal_id, a.sample_id AS sample_a, b.sample_id AS sample_b,
    coalesce(len([v FOR v IN a.minor IF list_contains(b.minor, v)]), 0) AS in_both,
    coalesce(len(a.minor), 0) + coalesce(len(b.minor), 0) - in_both AS in_either,
    in_both / nullif(in_either, 0) AS agreement
FROM study_samples AS a JOIN study_samples AS b USING (run_id, animal_id) WHERE a.sample_id < b.sample_id
