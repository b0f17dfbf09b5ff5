-- uses: narrowed_measures
SELECT m.* EXCLUDE (edition), source_file, pulocationid, dolocationid, payment_type, extra,
       tip_amount, tolls_amount, congestion_surcharge, airport_fee, cbd_congestion_fee
FROM narrowed_measures m JOIN trips_text USING (trip_id)
WHERE edition = 'text'
