-- uses: original_trips
SELECT trip_id, source_file, column_name, value
FROM (
    SELECT trip_id, source_file, CAST(COLUMNS(* EXCLUDE (
        trip_id, source_file, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag
    )) AS DOUBLE)
    FROM original_trips
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (trip_id, source_file))))
