-- uses: trip_numbers
WITH nulls AS (
    SELECT trip_id, source_file, column_name FROM trip_numbers
    WHERE value IS NULL AND column_name IN
        ('trip_distance', 'pulocationid', 'dolocationid', 'payment_type', 'fare_amount', 'total_amount')
    UNION ALL
    SELECT trip_id, source_file, 'tpep_pickup_datetime' FROM trips WHERE tpep_pickup_datetime IS NULL
    UNION ALL
    SELECT trip_id, source_file, 'tpep_dropoff_datetime' FROM trips WHERE tpep_dropoff_datetime IS NULL
), bounds(column_name, low, high) AS (
    VALUES ('trip_distance', 0, NULL), ('pulocationid', 1, 265), ('dolocationid', 1, 265)
)
SELECT *, 'Null values found in mandatory column' AS detail, 'mandatory_null_check' AS check_name
FROM nulls
UNION ALL
SELECT
    trip_id,
    source_file,
    column_name,
    if(value < low, 'Values below minimum (' || low || ')', 'Values above maximum (' || high || ')'),
    'range_check'
FROM trip_numbers JOIN bounds USING (column_name)
WHERE value < low OR value > high
