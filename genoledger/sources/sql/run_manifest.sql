SELECT file_path, kind, run_id, grp, folder, file_name, IF(kind = 'variants', left(file_name, -4), NULL) AS raw_id,
    chosen
FROM listed_files
