-- uses: row_errors
SELECT
    trip_id,
    source_file,
    if(count(column_name) = 0, 'published', 'quarantine') AS destination,
    coalesce(string_agg(column_name, ',' ORDER BY column_name), '') AS bad_columns
FROM trips LEFT JOIN row_errors USING (trip_id, source_file)
GROUP BY trip_id, source_file
