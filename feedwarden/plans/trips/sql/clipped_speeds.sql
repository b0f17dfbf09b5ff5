-- uses: trip_measures
WITH RECURSIVE kept AS (
    SELECT 0 AS pass, pulocationid, average_speed_mph AS speed
    FROM trip_measures JOIN trips USING (trip_id)
    WHERE edition = 'original' AND pulocationid IS NOT NULL AND isfinite(speed) AND speed > 0
    UNION ALL
    SELECT pass + 1, pulocationid, speed
    FROM kept
    WHERE pass < 10
    WINDOW area AS (PARTITION BY pulocationid)
    QUALIFY abs(speed - avg(speed) OVER area) <= 3.000000000003 * stddev_pop(speed) OVER area
         OR min(speed) OVER area = max(speed) OVER area
), passes AS (
    SELECT pulocationid, pass, count(*) AS n, avg(speed) AS mean, min(speed) AS low, max(speed) AS high
    FROM kept
    GROUP BY ALL
)
SELECT
    pulocationid,
    max(n) AS trip_count,
    min(n) AS kept_trips,
    CAST(count(DISTINCT n) - 1 AS INT) AS rounds,
    arg_max(mean, pass) AS mean_speed_mph,
    arg_max(low, pass) AS min_speed_mph,
    arg_max(high, pass) AS max_speed_mph
FROM passes
GROUP BY pulocationid
