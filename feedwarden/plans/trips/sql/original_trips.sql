-- uses: trips_without_nan
SELECT * EXCLUDE (edition) FROM trips_without_nan WHERE edition = 'original'
