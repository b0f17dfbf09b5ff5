-- uses: delivered_stays
WITH changes AS (
    SELECT *, (name, age, gender, diagnosis, ward, doctor_id, cost_eur, insurance, readmission) AS content
    FROM delivered_stays
    QUALIFY content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY site_id, patient_id, admission_date, discharge_date ORDER BY received_at, record_id
    )
)
SELECT
    site_id,
    patient_id,
    admission_date,
    discharge_date,
    CAST(row_number() OVER stay AS INT) AS version_no,
    record_id,
    ward,
    cost_eur,
    received_at AS valid_from,
    lead(received_at) OVER stay AS valid_to
FROM changes
WINDOW stay AS (PARTITION BY site_id, patient_id, admission_date, discharge_date ORDER BY received_at, record_id)
