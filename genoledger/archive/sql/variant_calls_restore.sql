WITH numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY file_id, row_id, attr_id ORDER BY cell_id) AS INTEGER) AS rec_no
    FROM stored_cells
    WHERE store_name = 'variants' AND attr_id IN (
        'SAMPLE_ID', 'TYPE', 'BASE', 'SNP', 'FREQ', 'CODON', 'FEATURE', 'DEPTH', 'DEL', 'INS', 'SCD', 'NOTE')
)
SELECT file_id, row_id, rec_no, @value('SAMPLE_ID') AS raw_id, @value('TYPE') AS call_type, @value('BASE') AS base_pos,
    @value('SNP') AS snp, @value('FREQ') AS freq, @value('CODON') AS codon, @value('FEATURE') AS feature,
    @value('DEPTH') AS read_depth, @value('DEL') AS del_reads, @value('INS') AS ins_reads, @value('SCD') AS scd,
    @value('NOTE') AS note
FROM numbered GROUP BY ALL
