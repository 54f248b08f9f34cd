-- The attribute under which each column of an analysis record is stored.
SELECT * FROM (VALUES
    ('sample_id', 'SAMPLE_ID'), ('run_input', 'INPUT'), ('raw_reads', 'RAW READS'), ('coverage', 'COVERAGE'),
    ('average_depth', 'AVG DEPTH'), ('mutations', 'MUTATIONS'), ('mut_syn', 'MUT SYN'), ('mut_nsyn', 'MUT NSYN'),
    ('subclonal', 'SUB CLONAL'), ('indels', 'INDELS'), ('cgs_number', 'CGS_Number'),
    ('genbank_reference_file', 'GENBANK_REFERENCE_FILE'), ('clade', 'clade'), ('qc_score', 'qc.overallScore'),
    ('total_substitutions', 'totalSubstitutions'), ('total_aa_substitutions', 'totalAminoacidSubstitutions'),
    ('substitutions', 'substitutions'), ('deletions', 'deletions'), ('insertions', 'insertions'),
    ('aa_substitutions', 'aaSubstitutions'), ('aa_deletions', 'aaDeletions'),
    ('private_mutations', 'qc.privateMutations.total'), ('lineage', 'Lineage'), ('ambiguity_score', 'Ambiguity score'),
    ('scorpio_call', 'Scorpio call'), ('scorpio_support', 'Scorpio support'), ('pangolin_version', 'pangolin version'),
    ('pangolearn_version', 'pangoLEARN version'), ('fasta_path', 'FASTA_PATH')
) AS attributes (column_name, attr_id)
