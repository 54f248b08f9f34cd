-- Metadata records that were not merged and have a file name, a sample and a load time.
SELECT file_id, row_id, @value('FileName') AS file_name, @value('SAMPLE_ID') AS sample_id, @value('TIMESTAMP') AS stamp
FROM stored_cells WHERE store_name = 'metadata' GROUP BY ALL
HAVING count(*) = count(DISTINCT attr_id) AND file_name || sample_id || stamp IS NOT NULL
