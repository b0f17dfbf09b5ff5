-- uses: current_stays
SELECT
    site_id,
    ward,
    CAST(admission_date AS DATE) + CAST(night AS INT) AS census_date,
    count(*) AS occupied_beds,
    count(*) FILTER (night = 0) AS admitted,
    sum(cost_per_day) AS day_cost_eur
FROM (SELECT *, unnest(range(greatest(length_of_stay_days, 1))) AS night FROM current_stays)
GROUP BY ALL
