SELECT sample_id, reason_for_sequencing, @date(date_arrived) AS arrived,
    CAST(DATE '2022-06-01' - arrived AS INTEGER) AS days_waiting, @date(sequencing_date) IS NOT NULL AS marked_sequenced
FROM current_assignments
ANTI JOIN measured_samples USING (sample_id)
ANTI JOIN (SELECT attr_val AS sample_id FROM stored_cells WHERE store_name = 'analysis' AND attr_id = 'SAMPLE_ID')
    USING (sample_id)
