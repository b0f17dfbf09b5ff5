-- uses: original_trips
WITH gaps AS (
    SELECT
        source_file,
        vendorid,
        total_amount - (
            fare_amount + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(extra, 0)
            + coalesce(airport_fee, 0) + coalesce(congestion_surcharge, 0)
            + coalesce(cbd_congestion_fee, 0)
        ) AS gap,
        CASE WHEN isnan(gap) THEN NULL
             WHEN abs(gap) < 1e17 THEN round_even(gap * 100, 0)
             ELSE sign(gap) * 1e19 END AS cents
    FROM original_trips
)
SELECT
    source_file,
    vendorid,
    count(cents) AS checked_trips,
    count(*) FILTER (cents > 1) AS overstated_trips,
    count(*) FILTER (cents < -1) AS understated_trips,
    count(*) FILTER (abs(cents) >= 9e18) AS unsummable_trips,
    CAST(sum(CAST(if(abs(cents) > 1 AND abs(cents) < 9e18, cents, 0) AS BIGINT)) AS DECIMAL(38, 0))
        AS net_gap_cents
FROM gaps
GROUP BY ALL
