SELECT analysis_records.*, fasta_path FROM analysis_records JOIN fasta_manifest USING (run_id, sample_id) WHERE used
