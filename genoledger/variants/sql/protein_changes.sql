-- Each sample's distinct protein changes in its newest clade call.
SELECT DISTINCT *
FROM (SELECT sample_id, unnest(string_split(aa_substitutions, ',')) AS mutation FROM current_clade_calls)
WHERE mutation != ''
