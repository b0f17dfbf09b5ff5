-- uses: file_periods
WITH months AS (
    SELECT strftime(unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)), '%Y-%m') AS period
    FROM file_periods JOIN trip_files USING (source_file)
), names AS (
    SELECT source_file, period, modified_at, footer
    FROM (SELECT 'yellow_tripdata_' || period || '.parquet' AS source_file, period FROM months)
    FULL JOIN trip_files USING (source_file)
)
SELECT
    source_file,
    period,
    (SELECT count(*) FROM trips t WHERE t.source_file = names.source_file)
        + (SELECT count(*) FROM trips_text t WHERE t.source_file = names.source_file) AS row_count,
    CASE WHEN period IS NULL THEN 'bad_name'
         WHEN modified_at IS NULL THEN 'missing'
         WHEN footer IS NULL THEN 'unreadable'
         WHEN source_file NOT IN (SELECT source_file FROM trips UNION SELECT source_file FROM trips_text)
             THEN 'no_rows'
         ELSE 'ok' END AS status
FROM names
