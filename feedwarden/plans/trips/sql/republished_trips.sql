-- uses: published_trips
WITH accepted AS (
    SELECT source_file
    FROM trips_without_nan
    WHERE edition = 'reissued'
    GROUP BY source_file
    HAVING bool_and((
        trip_distance >= 0 AND pulocationid BETWEEN 1 AND 265 AND dolocationid BETWEEN 1 AND 265
        AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND payment_type IS NOT NULL AND fare_amount IS NOT NULL AND total_amount IS NOT NULL
    ) IS TRUE)
)
SELECT 'original' AS edition, * FROM published_trips WHERE source_file NOT IN (FROM accepted)
UNION ALL BY NAME
SELECT period, t.*
FROM enriched_editions t JOIN file_periods USING (source_file)
WHERE edition = 'reissued' AND source_file IN (FROM accepted)
