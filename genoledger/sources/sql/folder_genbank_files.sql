SELECT run_id, grp, folder, string_agg(file_name, '' ORDER BY file_name) AS genbank_reference_file
FROM listed_files WHERE kind = 'genbank' GROUP BY ALL
