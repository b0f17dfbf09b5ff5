-- uses: record_verdicts
WITH kept AS (
    SELECT *, (epoch_us(discharge_date) - epoch_us(admission_date)) // 86400000000 AS length_of_stay_days
    FROM normalized_records SEMI JOIN (FROM record_verdicts WHERE is_valid) USING (record_id)
    QUALIFY record_id = min(record_id) OVER (PARTITION BY delivery_id, patient_id, admission_date, discharge_date)
)
SELECT
    * REPLACE (
        strftime(admission_date, '%Y-%m-%d') AS admission_date,
        strftime(discharge_date, '%Y-%m-%d') AS discharge_date,
        readmission = 'true' AS readmission
    ),
    CASE WHEN age <= 18 THEN 'child'
         WHEN age <= 35 THEN 'young_adult'
         WHEN age <= 50 THEN 'adult'
         WHEN age <= 65 THEN 'middle_age'
         ELSE 'senior' END AS age_group,
    round_even(cost_eur / greatest(length_of_stay_days, 1) * 100, 0) / 100 AS cost_per_day
FROM kept
