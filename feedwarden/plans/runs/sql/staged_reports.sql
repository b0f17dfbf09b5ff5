-- uses: staged_offences
WITH counted AS (
    SELECT
        run_id,
        column_names,
        count(DISTINCT staged_id) AS backup_checked_rows,
        metrics.valid_rows - metrics.duplicates_removed AS backup_row_count_expected,
        count(DISTINCT staged_id) AS backup_row_count_actual,
        count(*) FILTER (check_name = 'null_critical') AS backup_null_critical,
        count(*) FILTER (check_name = 'stay_mismatch') AS backup_stay_mismatch,
        count(*) FILTER (check_name = 'cost_per_day_mismatch') AS backup_cost_per_day_mismatch,
        count(*) FILTER (check_name = 'invalid_age_group') AS backup_invalid_age_group,
        count(*) FILTER (check_name = 'invalid_readmission_type') AS backup_invalid_readmission_type,
        count(*) FILTER (check_name = 'stay_out_of_bounds') AS backup_stay_out_of_bounds,
        count(*) FILTER (check_name = 'negative_cost_per_day') AS backup_negative_cost_per_day,
        count(*) FILTER (check_name = 'negative_cost') AS backup_negative_cost,
        count(*) FILTER (check_name = 'remaining_duplicates') AS backup_remaining_duplicates
    FROM staged_runs
    LEFT JOIN staged_stays USING (run_id)
    LEFT JOIN staged_offences USING (run_id, staged_id)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (column_names),
    CASE WHEN backup_checked_rows = 0 THEN 'no_rows'
         WHEN NOT list_has_all(column_names, ['age_group', 'cost_per_day', 'length_of_stay_days', 'readmission'])
             THEN 'missing_columns'
         WHEN backup_null_critical > 0 THEN 'null_critical'
         WHEN backup_row_count_expected IS DISTINCT FROM backup_row_count_actual THEN 'row_count'
         WHEN backup_stay_mismatch > 0 THEN 'stay_mismatch'
         WHEN backup_cost_per_day_mismatch > 0 THEN 'cost_per_day_mismatch'
         WHEN backup_invalid_age_group > 0 THEN 'invalid_age_group'
         WHEN backup_invalid_readmission_type > 0 THEN 'invalid_readmission_type'
         WHEN backup_stay_out_of_bounds > 0 THEN 'stay_out_of_bounds'
         WHEN backup_negative_cost_per_day > 0 THEN 'negative_cost_per_day'
         WHEN backup_negative_cost > 0 THEN 'negative_cost'
         WHEN backup_remaining_duplicates > 0 THEN 'remaining_duplicates' END AS first_failure,
    first_failure IS NULL AS passed
FROM counted
