-- The samples whose newest call names a lineage.
SELECT sample_id, lineage FROM sample_lineage_calls WHERE age = 1 AND lineage != 'None'
