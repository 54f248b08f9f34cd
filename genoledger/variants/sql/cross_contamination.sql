WITH results AS (
    SELECT run_id, grp, folder, raw_id, sample_id,
        coalesce(list(DISTINCT variant) FILTER (consensus), []) AS fixed,
        coalesce(list(DISTINCT variant) FILTER (NOT consensus), []) AS minor
    FROM sample_variant_calls WHERE variant IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT run_id, grp, folder, giver.raw_id AS donor, taker.raw_id AS recipient, taker.sample_id, taker.minor,
        [v FOR v IN giver.fixed IF NOT list_contains(taker.fixed, v)] AS telling
    FROM results AS giver JOIN results AS taker USING (run_id, grp, folder) WHERE giver.raw_id != taker.raw_id
)
SELECT run_id, grp, folder, donor, recipient, len(telling) AS markers,
    len([v FOR v IN telling IF list_contains(minor, v)]) AS leaked, leaked / markers AS leaked_share,
    sample_id IS NOT DISTINCT FROM 'NTC' AS into_control
FROM pairs WHERE leaked >= 3 AND 4 * leaked >= markers
