-- The samples that have a lineage and a collection date.
SELECT * FROM sample_lineages JOIN current_metadata USING (sample_id) WHERE collected IS NOT NULL
