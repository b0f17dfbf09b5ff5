WITH fares AS (
    SELECT trip_id, pulocationid, dolocationid, fare_amount FROM trips
    WHERE isfinite(fare_amount) AND fare_amount > 0
), routes AS (
    SELECT
        pulocationid,
        dolocationid,
        count(*) AS route_trips,
        list(fare_amount ORDER BY fare_amount)[(count(*) + 3) // 4] AS q1,
        list(fare_amount ORDER BY fare_amount)[(3 * count(*) + 3) // 4] AS q3
    FROM fares
    GROUP BY pulocationid, dolocationid
    HAVING count(*) >= 20
)
SELECT *, if(fare_amount > q3, 'high', 'low') AS side
FROM fares JOIN routes USING (pulocationid, dolocationid)
WHERE fare_amount > q3 + 3 * (q3 - q1) OR fare_amount < q1 - 3 * (q3 - q1)
