-- uses: trip_numbers, schema_findings
WITH fees AS (
    SELECT * FROM trip_numbers
    WHERE column_name IN
        ('tip_amount', 'tolls_amount', 'extra', 'airport_fee', 'congestion_surcharge', 'cbd_congestion_fee')
), named_years AS (
    SELECT *, split_part(split_part(regexp_replace(source_file, '\.[^.]+$', ''), '_', -1), '-', 1) AS named
    FROM trips
), warnings AS (
    SELECT source_file, column_name, if(value IS NULL, 'null', 'negative') AS finding FROM fees
    WHERE value IS NULL OR value < 0
    UNION ALL
    SELECT source_file, column_name, 'below_minimum' FROM trip_numbers
    WHERE column_name IN ('passenger_count', 'fare_amount', 'total_amount') AND value < 0
    UNION ALL
    SELECT source_file, column_name, 'above_maximum' FROM trip_numbers
    WHERE column_name = 'passenger_count' AND value > 9
    UNION ALL
    SELECT source_file, column_name, 'outside_set' FROM trip_numbers
    WHERE column_name IN ('payment_type', 'ratecodeid') AND value NOT BETWEEN 1 AND 6
    UNION ALL
    SELECT source_file, 'store_and_fwd_flag', 'outside_set' FROM trips
    WHERE NOT regexp_full_match(store_and_fwd_flag, '[\t-\r\x85\pZ]*[YNyn][\t-\r\x85\pZ]*')
    UNION ALL
    SELECT source_file, 'tpep_dropoff_datetime', 'before_pickup' FROM trips
    WHERE tpep_dropoff_datetime < tpep_pickup_datetime
    UNION ALL
    SELECT source_file, 'tpep_dropoff_datetime', 'equals_pickup' FROM trips
    WHERE tpep_dropoff_datetime = tpep_pickup_datetime
    UNION ALL
    SELECT source_file, 'total_amount', 'below_fare' FROM original_trips
    WHERE total_amount >= 0 AND total_amount < fare_amount
    UNION ALL
    SELECT source_file, 'tpep_pickup_datetime', 'wrong_year' FROM named_years
    WHERE regexp_full_match(named, '[0-9]+') AND year(tpep_pickup_datetime) <> try_cast(named AS DOUBLE)
)
SELECT source_file, column_name, finding, count(*) AS affected_rows
FROM warnings
ANTI JOIN (FROM schema_findings WHERE severity = 'info') USING (source_file, column_name)
GROUP BY ALL
