-- uses: original_trips
WITH numbered AS (
    SELECT
        *,
        (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
         abs(fare_amount)) AS ride,
        row_number() OVER (PARTITION BY ride, fare_amount ORDER BY trip_id) AS turn
    FROM original_trips
)
SELECT r.trip_id AS refund_trip_id, r.source_file, r.fare_amount, c.trip_id AS charge_trip_id
FROM (FROM numbered WHERE fare_amount < 0) r
LEFT JOIN (FROM numbered WHERE fare_amount > 0) c ON r.ride IS NOT DISTINCT FROM c.ride AND r.turn = c.turn
