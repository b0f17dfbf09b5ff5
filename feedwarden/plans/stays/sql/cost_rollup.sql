-- uses: current_stays
SELECT
    CAST(3 - bit_count(grouping(site_id, ward, age_group)) AS INT) AS depth,
    site_id,
    ward,
    age_group,
    count(*) AS stays,
    count(DISTINCT (site_id, patient_id)) FILTER (patient_id <> 'P0000') AS patients,
    sum(cost_eur) AS total_cost_eur,
    avg(length_of_stay_days) AS mean_stay_days,
    median(cost_per_day) AS median_cost_per_day,
    avg(CAST(readmission AS INT)) AS readmission_share
FROM current_stays
GROUP BY ROLLUP (site_id, ward, age_group)
HAVING count(*) > 0
