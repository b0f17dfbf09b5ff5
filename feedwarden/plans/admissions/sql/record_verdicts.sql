-- uses: normalized_records
SELECT
    record_id,
    delivery_id,
    concat_ws(
        ',',
        if(gender IN ('M', 'F'), NULL, 'gender'),
        if(readmission IN ('true', 'false'), NULL, 'readmission'),
        if(regexp_full_match(patient_id, 'P\p{Nd}{4}'), NULL, 'patient'),
        if(regexp_full_match(doctor_id, 'DR\p{Nd}{3}'), NULL, 'doctor'),
        if(age BETWEEN 0 AND 120, NULL, 'age'),
        if(cost_eur >= 0, NULL, 'cost'),
        if(discharge_date >= admission_date, NULL, 'dates'),
        if(name <> '' AND diagnosis <> '' AND ward <> '' AND insurance <> '', NULL, 'required_text')
    ) AS failed_rules,
    failed_rules = '' AS is_valid
FROM normalized_records
