-- Each sample's distinct substitutions in its newest clade call.
SELECT DISTINCT * FROM (SELECT sample_id, unnest(string_split(substitutions, ',')) AS item FROM current_clade_calls)
WHERE item != ''
