-- Every two genomes at most two substitutions apart, in both orders, and each genome with itself.
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY sample_id) AS size FROM genome_items
)
SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, CAST(a.size + b.size - 2 * count(*) AS INTEGER) AS distance
FROM sized AS a JOIN sized AS b ON a.item = b.item AND abs(a.size - b.size) <= 2
GROUP BY a.sample_id, b.sample_id, a.size, b.size HAVING distance <= 2
UNION ALL
SELECT a.sample_id, b.sample_id, 2 FROM sized AS a JOIN sized AS b USING (size) WHERE size = 1 AND a.item != b.item
