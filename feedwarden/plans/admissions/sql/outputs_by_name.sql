-- uses: clean_records
WITH latest AS (
    SELECT delivery_id, source_file, count(*) OVER (PARTITION BY source_file) - 1 AS replaced_deliveries
    FROM published_deliveries
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY received_at DESC, delivery_id DESC) = 1
)
FROM latest JOIN clean_records USING (delivery_id)
