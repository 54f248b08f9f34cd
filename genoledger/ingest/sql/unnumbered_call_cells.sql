-- Each variant call's twelve cells, with its number within its record.
WITH numbered AS (
    SELECT [run_id, grp, raw_id] AS record,
        CAST(row_number() OVER (PARTITION BY run_id, grp, raw_id ORDER BY folder, line_no) AS INTEGER) AS rec_no,
        raw_id AS "SAMPLE_ID", call_type AS "TYPE", base_pos AS "BASE", snp AS "SNP", freq AS "FREQ", codon AS "CODON",
        feature AS "FEATURE", read_depth AS "DEPTH", del_reads AS "DEL", ins_reads AS "INS", scd AS "SCD",
        note AS "NOTE"
    FROM sample_variant_calls
)
SELECT * FROM numbered UNPIVOT INCLUDE NULLS (attr_val FOR attr_id IN (COLUMNS(* EXCLUDE (record, rec_no))))
