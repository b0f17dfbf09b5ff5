WITH expected AS (
    SELECT unnest(['tpep_pickup_datetime', 'tpep_dropoff_datetime']) AS column_name, 'datetime' AS kind
    UNION ALL
    SELECT unnest(['trip_distance', 'pulocationid', 'dolocationid', 'payment_type', 'fare_amount',
                   'total_amount']), 'numeric'
    UNION ALL
    SELECT unnest(['passenger_count', 'tip_amount', 'tolls_amount', 'extra', 'airport_fee',
                   'congestion_surcharge', 'cbd_congestion_fee', 'store_and_fwd_flag',
                   'ratecodeid']), 'optional'
), located AS (
    SELECT
        *,
        list_position(list_transform(footer, lambda it: it.column_name), column_name) AS place,
        footer[place].column_type AS found_type
    FROM trip_files, expected
)
SELECT
    source_file,
    column_name,
    if(kind = 'optional', 'info', 'error') AS severity,
    CASE WHEN kind = 'optional' THEN 'optional_column_absent'
         WHEN place IS NULL THEN 'mandatory_columns_exist'
         ELSE 'data_type_check' END AS check_name,
    CASE WHEN kind = 'optional' THEN 'Optional column not present'
         WHEN place IS NULL THEN 'Mandatory columns missing from file'
         ELSE 'Expected ' || kind || ' column' END AS detail,
    found_type
FROM located
WHERE CASE kind
    WHEN 'optional' THEN place IS NOT NULL
    WHEN 'datetime' THEN found_type IN ('timestamp', 'timestamp_ntz')
    ELSE found_type IN ('tinyint', 'smallint', 'int', 'bigint', 'float', 'double')
        OR found_type LIKE 'decimal%'
END IS NOT TRUE
