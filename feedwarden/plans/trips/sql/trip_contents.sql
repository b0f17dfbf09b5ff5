-- uses: trips_without_nan
SELECT edition, trip_id, source_file,
       struct_pack(*COLUMNS(* EXCLUDE (edition, trip_id, source_file))) AS content
FROM trips_without_nan
