SELECT file_path AS fasta_path, run_id, grp, folder, @core_id(file_name) AS sample_id,
    grp = min(grp) OVER (PARTITION BY run_id) AS used
FROM listed_files WHERE kind = 'fasta'
