-- uses: staged_reports, current_runs
WITH decided AS (
    SELECT
        run_id,
        source_file,
        CASE WHEN status = 'succeeded' THEN 'already_done' WHEN passed THEN 'published' ELSE 'failed' END AS outcome,
        if(outcome = 'failed', first_failure, NULL) AS first_failure
    FROM staged_runs JOIN staged_reports USING (run_id) LEFT JOIN current_runs USING (run_id)
)
SELECT
    d.*,
    count(staged_id) AS output_rows,
    count(staged_id) FILTER (list_bool_or(list_transform(
        [patient_id, name, gender, admission_date, discharge_date, diagnosis, ward, doctor_id,
         insurance, readmission, age_group],
        lambda it: regexp_matches(it, '^[\t-\r\x85\pZ]*[=+@-]')
    ))) AS escaped_rows
FROM decided d LEFT JOIN staged_stays s ON s.run_id = d.run_id AND outcome = 'published'
GROUP BY ALL
