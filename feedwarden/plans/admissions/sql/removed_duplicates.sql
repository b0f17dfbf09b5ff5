-- uses: judged_records
WITH valid AS (
    SELECT *, min(record_id) OVER (PARTITION BY delivery_id, patient_id, admission_date, discharge_date) AS first_id
    FROM judged_records
    WHERE is_valid
)
SELECT
    r.record_id,
    r.delivery_id,
    k.record_id AS kept_record_id,
    concat_ws(
        ',',
        if(r.age <> k.age, 'age', NULL),
        if(r.cost_eur <> k.cost_eur, 'cost_eur', NULL),
        if(r.diagnosis <> k.diagnosis, 'diagnosis', NULL),
        if(r.doctor_id <> k.doctor_id, 'doctor_id', NULL),
        if(r.gender <> k.gender, 'gender', NULL),
        if(r.insurance <> k.insurance, 'insurance', NULL),
        if(r.name <> k.name, 'name', NULL),
        if(r.readmission <> k.readmission, 'readmission', NULL),
        if(r.ward <> k.ward, 'ward', NULL)
    ) AS differing_columns
FROM valid r JOIN valid k ON k.record_id = r.first_id
WHERE r.record_id <> k.record_id
