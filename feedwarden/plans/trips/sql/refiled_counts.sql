-- uses: file_periods
SELECT
    coalesce(strftime(tpep_pickup_datetime, '%Y-%m'), 'unknown') AS pickup_period,
    source_file,
    count(*) AS row_count,
    CAST(date_diff('month', tpep_pickup_datetime, first_day) AS INT) AS months_late
FROM trips LEFT JOIN file_periods USING (source_file)
GROUP BY ALL
