-- uses: parsed_trip_text
WITH cells AS (
    SELECT
        *,
        column_name IN ('tip_amount', 'tolls_amount', 'extra', 'airport_fee', 'congestion_surcharge',
                        'cbd_congestion_fee') AS is_fee,
        column_name IN ('trip_distance', 'pulocationid', 'dolocationid', 'payment_type') AS blocks
    FROM parsed_trip_text
)
SELECT *, count(*) AS affected_rows
FROM (
    SELECT source_file, column_name, 'non_numeric' AS finding, if(blocks, 'error', 'warning') AS severity
    FROM cells
    WHERE raw IS NOT NULL AND number IS NULL
      AND (blocks OR is_fee OR column_name IN ('passenger_count', 'fare_amount', 'total_amount'))
    UNION ALL
    SELECT source_file, column_name, 'null', 'warning' FROM cells WHERE is_fee AND number IS NULL
    UNION ALL
    SELECT source_file, 'tpep_pickup_datetime,tpep_dropoff_datetime', 'invalid_datetime', 'error'
    FROM cells
    WHERE column_name LIKE 'tpep%' AND raw IS NOT NULL AND moment IS NULL
)
GROUP BY ALL
