-- uses: trip_measures
SELECT * REPLACE (
    CAST(passenger_count AS FLOAT) AS passenger_count,
    CAST(trip_distance AS FLOAT) AS trip_distance,
    CAST(fare_amount AS FLOAT) AS fare_amount,
    CAST(total_amount AS FLOAT) AS total_amount,
    CAST(trip_duration_minutes AS FLOAT) AS trip_duration_minutes,
    CAST(average_speed_mph AS FLOAT) AS average_speed_mph,
    CAST(revenue_per_mile AS FLOAT) AS revenue_per_mile
)
FROM trip_measures
