-- uses: trip_contents
SELECT
    min(trip_id) AS trip_id,
    arg_min(source_file, trip_id) AS source_file,
    count(*) AS copies,
    count(DISTINCT source_file) AS file_count
FROM trip_contents
WHERE edition = 'original'
GROUP BY content
