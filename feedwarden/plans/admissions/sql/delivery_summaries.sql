-- uses: processed_records
WITH counts AS (
    SELECT
        delivery_id,
        count(*) AS total_rows,
        count(*) FILTER (is_valid) AS valid_rows,
        count(*) FILTER (NOT is_valid) AS invalid_rows,
        count(*) FILTER (is_valid AND patient_id IS NULL) AS duplicates_removed,
        count(patient_id) AS processed_rows,
        count(*) FILTER (
            length_of_stay_days <> CAST(discharge_date AS DATE) - CAST(admission_date AS DATE)
        ) AS backup_stay_mismatch,
        count(*) FILTER (length_of_stay_days > 365) AS backup_stay_out_of_bounds,
        count(patient_id) - count(DISTINCT patient_id || admission_date || discharge_date)
            AS backup_remaining_duplicates
    FROM record_verdicts LEFT JOIN processed_records USING (record_id, delivery_id)
    GROUP BY delivery_id
)
SELECT
    *,
    CASE WHEN processed_rows = 0 THEN 'no_rows'
         WHEN backup_stay_mismatch > 0 THEN 'stay_mismatch'
         WHEN backup_stay_out_of_bounds > 0 THEN 'stay_out_of_bounds'
         WHEN backup_remaining_duplicates > 0 THEN 'remaining_duplicates' END AS failure,
    if(failure IS NULL, processed_rows, 0) AS output_rows,
    invalid_rows AS invalid_rows_written
FROM counts
