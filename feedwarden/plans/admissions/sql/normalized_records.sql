-- uses: parsed_fields
SELECT
    record_id,
    delivery_id,
    max(bare) FILTER (column_name = 'patient_id') AS patient_id,
    max(bare) FILTER (column_name = 'name') AS name,
    max(number) FILTER (column_name = 'age') AS age,
    max(CASE upper(bare) WHEN 'MALE' THEN 'M' WHEN 'FEMALE' THEN 'F' ELSE upper(bare) END)
        FILTER (column_name = 'gender') AS gender,
    max(moment) FILTER (column_name = 'admission_date') AS admission_date,
    max(moment) FILTER (column_name = 'discharge_date') AS discharge_date,
    max(bare) FILTER (column_name = 'diagnosis') AS diagnosis,
    max(bare) FILTER (column_name = 'ward') AS ward,
    max(bare) FILTER (column_name = 'doctor_id') AS doctor_id,
    max(number) FILTER (column_name = 'cost_eur') AS cost_eur,
    max(bare) FILTER (column_name = 'insurance') AS insurance,
    max(lower(bare)) FILTER (column_name = 'readmission') AS readmission
FROM parsed_fields
GROUP BY record_id, delivery_id
