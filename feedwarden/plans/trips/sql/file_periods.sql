SELECT source_file, source_file[17:23] AS period, CAST(period || '-01' AS DATE) AS first_day
FROM (
    SELECT source_file FROM trip_files
    UNION SELECT source_file FROM trips
    UNION SELECT source_file FROM trips_reissued
)
WHERE regexp_full_match(source_file, 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet')
