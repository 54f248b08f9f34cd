SELECT file_id, row_id, @value('SAMPLE_ID') AS sample_id, @value('TIMESTAMP') AS "timestamp",
    @value('REPLICATE_NUMBER') AS replicate_number, @value('RX_STATUS') AS rx_status, @value('GROUP') AS "group",
    @value('ANIMAL_ID') AS animal_id
FROM stored_cells WHERE store_name = 'metadata' GROUP BY ALL
