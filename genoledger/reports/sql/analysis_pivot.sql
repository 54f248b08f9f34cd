SELECT file_id, row_id, @value('SAMPLE_ID') AS sample_id, @value('FASTA_PATH', 'PATH') AS fasta_path,
    @value('Lineage') AS lineage, @value('Scorpio call') AS scorpio_call,
    @value('pangolin version') AS pangolin_version, @value('clade') AS clade, @value('CGS_Number') AS cgs_number,
    @value('aaSubstitutions') AS aa_substitutions, @value('COVERAGE') AS coverage, @value('AVG DEPTH') AS average_depth,
    @value('MUTATIONS') AS mutations, @value('MUT SYN') AS mut_syn, @value('MUT NSYN') AS mut_nsyn,
    @value('SUB CLONAL') AS subclonal, @value('INDELS') AS indels, @value('INPUT') AS run_input,
    @value('RAW READS') AS raw_reads
FROM stored_cells WHERE store_name = 'analysis' GROUP BY ALL
