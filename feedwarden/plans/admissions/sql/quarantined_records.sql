-- uses: judged_records
SELECT
    record_id,
    delivery_id,
    age,
    admission_date,
    discharge_date,
    cost_eur,
    failed_rules,
    regexp_replace(
        nullif(COLUMNS(['patient_id', 'name', 'gender', 'diagnosis', 'ward', 'doctor_id', 'insurance',
                        'readmission']), ''),
        '^([=+@-])',
        '''\1'
    )
FROM judged_records
WHERE NOT is_valid
