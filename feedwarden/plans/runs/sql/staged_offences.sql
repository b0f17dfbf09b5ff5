WITH stays AS (
    SELECT
        * REPLACE (
            if(isnan(cost_eur), NULL, cost_eur) AS cost_eur,
            if(isnan(cost_per_day), NULL, cost_per_day) AS cost_per_day
        ),
        length_of_stay_days AS days,
        CASE WHEN regexp_full_match(admission_date || '/' || discharge_date, '\d{4}-\d\d-\d\d/\d{4}-\d\d-\d\d')
             THEN try_cast(discharge_date AS DATE) - try_cast(admission_date AS DATE) END AS true_days,
        min(staged_id) OVER (PARTITION BY run_id, patient_id, admission_date, discharge_date) AS first_id
    FROM staged_stays
), outcomes AS (
    SELECT
        staged_id,
        run_id,
        patient_id || admission_date || discharge_date || cost_eur || days || age_group || cost_per_day
            IS NULL AS null_critical,
        (days = true_days) IS NOT TRUE AS stay_mismatch,
        days IS NOT NULL AND nullif(
            abs(cost_per_day - round_even(cost_eur / greatest(days, 1) * 100, 0) / 100), 'NaN'
        ) > 0.01 AS cost_per_day_mismatch,
        coalesce(age_group, '') NOT IN ('child', 'young_adult', 'adult', 'middle_age', 'senior')
            AS invalid_age_group,
        coalesce(readmission, '') NOT IN ('True', 'False') AS invalid_readmission_type,
        days < 0 OR days > 365 AS stay_out_of_bounds,
        cost_per_day < 0 AS negative_cost_per_day,
        cost_eur < 0 AS negative_cost,
        staged_id > first_id AS remaining_duplicates
    FROM stays
)
SELECT staged_id, check_name, run_id
FROM outcomes UNPIVOT (offends FOR check_name IN (COLUMNS(* EXCLUDE (staged_id, run_id))))
WHERE offends
