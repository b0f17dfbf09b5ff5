-- uses: trips_without_nan, parsed_trip_text
WITH inputs AS (
    SELECT edition, trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
           trip_distance, fare_amount, total_amount
    FROM trips_without_nan
    UNION ALL
    SELECT
        'text',
        trip_id,
        max(moment) FILTER (column_name = 'tpep_pickup_datetime'),
        max(moment) FILTER (column_name = 'tpep_dropoff_datetime'),
        max(number) FILTER (column_name = 'passenger_count'),
        max(number) FILTER (column_name = 'trip_distance'),
        max(number) FILTER (column_name = 'fare_amount'),
        max(number) FILTER (column_name = 'total_amount')
    FROM parsed_trip_text
    GROUP BY trip_id
)
SELECT
    *,
    (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 / 60 AS trip_duration_minutes,
    if(trip_duration_minutes > 0, trip_distance / (trip_duration_minutes / 60), NULL) AS average_speed_mph,
    CAST(year(tpep_pickup_datetime) AS SMALLINT) AS pickup_year,
    CAST(month(tpep_pickup_datetime) AS TINYINT) AS pickup_month,
    if(trip_distance > 0, nullif(total_amount / trip_distance, 'NaN'), NULL) AS revenue_per_mile,
    CASE WHEN trip_distance < 2 THEN 'Short'
         WHEN trip_distance < 10 THEN 'Medium'
         WHEN isfinite(trip_distance) THEN 'Long' END AS trip_distance_category,
    CASE WHEN fare_amount < 20 THEN 'Low'
         WHEN fare_amount < 50 THEN 'Medium'
         WHEN isfinite(fare_amount) THEN 'High' END AS fare_category,
    ['Night', 'Morning', 'Afternoon', 'Evening'][hour(tpep_pickup_datetime) // 6 + 1] AS trip_time_of_day
FROM inputs
