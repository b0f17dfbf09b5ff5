-- uses: parsed_fields
SELECT
    column_name,
    raw_value,
    count(*) AS record_count,
    count(DISTINCT site_id) AS site_count,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, raw_value NULLS FIRST) AS INT)
        AS value_rank
FROM parsed_fields
WHERE CASE column_name
    WHEN 'patient_id' THEN regexp_full_match(bare, 'P\p{Nd}{4}')
    WHEN 'doctor_id' THEN regexp_full_match(bare, 'DR\p{Nd}{3}')
    WHEN 'gender' THEN upper(bare) IN ('M', 'F', 'MALE', 'FEMALE')
    WHEN 'readmission' THEN lower(bare) IN ('true', 'false')
    WHEN 'age' THEN number BETWEEN 0 AND 120
    WHEN 'cost_eur' THEN number >= 0
    WHEN 'admission_date' THEN moment IS NOT NULL
    WHEN 'discharge_date' THEN moment IS NOT NULL
    ELSE bare <> ''
END IS NOT TRUE
GROUP BY column_name, raw_value
QUALIFY value_rank <= 5
