WITH per_run AS (
    SELECT @core_id(raw_id) AS sample_id, run_id, (modified_at, run_id, grp, folder, file_name, line_no) AS place,
        list_distinct([item FOR item IN string_split(substitutions, ',') IF item != '']) AS items
    FROM @lines(clade_calls)
    WHERE contains(raw_id, '_') AND raw_id NOT IN ('NC_045512.2', 'NC_045512.2_v4') AND trim(substitutions, ',') != ''
    QUALIFY place = max(place) OVER (PARTITION BY sample_id, run_id)
), newest AS (
    SELECT * FROM per_run QUALIFY place = max(place) OVER (PARTITION BY sample_id)
)
SELECT sample_id, per_run.run_id, newest.run_id AS newest_run,
    CAST(len(per_run.items) - len(list_intersect(per_run.items, newest.items)) AS INTEGER) AS only_earlier,
    CAST(len(newest.items) - len(list_intersect(per_run.items, newest.items)) AS INTEGER) AS only_newest,
    only_earlier > 5 AND only_newest > 5 AS possible_swap
FROM per_run JOIN newest USING (sample_id) WHERE per_run.run_id != newest.run_id
