-- uses: file_periods
WITH calendar AS (
    SELECT source_file,
           CAST(unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY)) AS DATE) AS pickup_date
    FROM file_periods SEMI JOIN trips USING (source_file)
), counts AS (
    SELECT source_file, pickup_date, count(trip_id) AS trip_count
    FROM calendar
    LEFT JOIN (SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM trips)
        USING (source_file, pickup_date)
    GROUP BY ALL
)
SELECT
    *,
    median(trip_count) OVER (PARTITION BY source_file) AS median_count,
    CASE WHEN trip_count = 0 THEN 'empty' WHEN 2 * trip_count < median_count THEN 'thin' ELSE 'ok' END AS status
FROM counts
