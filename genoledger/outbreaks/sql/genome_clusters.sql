WITH RECURSIVE reachable AS (
    SELECT sample_a, sample_b FROM genome_links
    UNION
    SELECT reachable.sample_a, link.sample_b
    FROM reachable JOIN genome_links AS link ON link.sample_a = reachable.sample_b
)
SELECT sample_a AS sample_id, cluster_id, cluster_size, links
FROM (SELECT sample_a, min(sample_b) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL)
JOIN (SELECT sample_a, count(*) - 1 AS links FROM genome_links GROUP BY ALL) USING (sample_a)
