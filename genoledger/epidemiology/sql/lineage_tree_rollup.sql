WITH memberships AS (
    SELECT lineage AS own,
        unnest([left(lineage, n) FOR n IN range(1, length(lineage) + 1) IF substr(lineage, n + 1, 1) IN ('.', '')])
            AS node
    FROM sample_lineages
), nodes AS (
    SELECT node, [left(node, n) FOR n IN range(1, length(node)) IF substr(node, n + 1, 1) = '.'] AS ancestors,
        count(*) FILTER (own = node) AS own_samples, count(*) AS total_samples
    FROM memberships GROUP BY node
)
SELECT node AS lineage, ancestors[-1] AS parent, CAST(len(ancestors) AS INTEGER) AS tree_depth, own_samples,
    total_samples
FROM nodes
