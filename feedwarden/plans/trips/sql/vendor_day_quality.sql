-- uses: original_trips
WITH days AS (
    SELECT
        vendorid,
        CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
        count(*) AS trip_count,
        count(*) FILTER (
            tpep_dropoff_datetime <= tpep_pickup_datetime
            OR fare_amount < 0
            OR (total_amount >= 0 AND total_amount < fare_amount)
        ) AS flagged_trips
    FROM original_trips
    WHERE tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    flagged_trips / trip_count AS flagged_share,
    (
        SELECT sum(b.flagged_trips) / sum(b.trip_count) FROM days b
        WHERE b.vendorid IS NOT DISTINCT FROM d.vendorid AND d.pickup_date - b.pickup_date BETWEEN 1 AND 28
    ) AS baseline_share
FROM days d
