-- uses: trip_contents
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY edition, source_file, content ORDER BY trip_id) AS copy_no
    FROM trip_contents SEMI JOIN trips_reissued USING (source_file)
)
SELECT
    if(edition = 'original', 'removed', 'added') AS change_kind,
    trip_id,
    source_file,
    content.tpep_pickup_datetime,
    content.total_amount
FROM numbered
QUALIFY count(*) OVER (PARTITION BY source_file, content, copy_no) = 1
