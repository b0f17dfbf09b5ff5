-- uses: narrowed_measures
SELECT m.*, source_file, pulocationid, dolocationid, payment_type, extra, tip_amount, tolls_amount,
       congestion_surcharge, airport_fee, cbd_congestion_fee
FROM narrowed_measures m JOIN trips_without_nan USING (edition, trip_id)
