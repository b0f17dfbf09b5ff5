-- uses: current_stays
SELECT *, CAST(admission_date AS DATE) AS admitted, CAST(discharge_date AS DATE) AS discharged
FROM current_stays
WHERE patient_id <> 'P0000'
