-- uses: published_trips
SELECT
    if(grouping(period) = 1, 'ALL', period) AS period,
    if(grouping(trip_distance_category) = 1, 'ALL', trip_distance_category) AS trip_distance_category,
    if(grouping(fare_category) = 1, 'ALL', fare_category) AS fare_category,
    if(grouping(trip_time_of_day) = 1, 'ALL', trip_time_of_day) AS trip_time_of_day,
    count(*) AS trip_count,
    CAST(sum(CAST(round_even(if(abs(amount) <= 1e9, amount, 0) * 100, 0) AS BIGINT)) AS BIGINT) AS revenue_cents,
    avg(average_speed_mph) AS mean_speed_mph,
    avg(trip_duration_minutes) FILTER (trip_duration_minutes > 0) AS mean_minutes
FROM published_trips JOIN (SELECT trip_id, total_amount AS amount FROM trips) USING (trip_id)
GROUP BY CUBE (period, trip_distance_category, fare_category, trip_time_of_day)
HAVING count(*) > 0
