-- uses: current_stays
SELECT
    site_id,
    discharge_date[:7] AS discharge_month,
    count(*) AS stays,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_days,
    list(delay ORDER BY delay)[(19 * count(*) + 19) // 20] AS p95_days,
    count(*) FILTER (delay > 30) AS late_stays
FROM (
    SELECT *, CAST(CAST(first_received_at AS DATE) - CAST(discharge_date AS DATE) AS INT) AS delay
    FROM current_stays
)
GROUP BY site_id, discharge_month
