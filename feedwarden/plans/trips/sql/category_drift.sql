-- uses: enriched_trips, file_periods
WITH classes AS (
    SELECT 'trip_distance_category' AS column_name, unnest(['Short', 'Medium', 'Long', NULL]) AS class
    UNION ALL SELECT 'fare_category', unnest(['Low', 'Medium', 'High', NULL])
    UNION ALL SELECT 'trip_time_of_day', unnest(['Night', 'Morning', 'Afternoon', 'Evening', NULL])
), labels AS (
    FROM (FROM enriched_trips JOIN file_periods USING (source_file))
    UNPIVOT INCLUDE NULLS (label FOR column_name IN (trip_distance_category, fare_category, trip_time_of_day))
), smoothed AS (
    SELECT period, column_name, class, count(*) FILTER (label IS NOT DISTINCT FROM class) + 1 AS n
    FROM labels JOIN classes USING (column_name)
    GROUP BY ALL
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY period, column_name) AS p FROM smoothed
), paired AS (
    SELECT *, lag(period) OVER months AS previous_period, lag(p) OVER months AS q
    FROM shares
    WINDOW months AS (PARTITION BY column_name, class ORDER BY period)
)
SELECT period, column_name, previous_period, sum((p - q) * ln(p / q)) AS drift
FROM paired
WHERE previous_period IS NOT NULL
GROUP BY ALL
