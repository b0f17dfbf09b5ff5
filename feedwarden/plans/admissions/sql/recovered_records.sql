-- uses: judged_records
WITH rejected AS (
    SELECT *, failed_rules NOT LIKE '%patient%' AND patient_id <> 'P0000' AND admission_date IS NOT NULL AS traceable
    FROM judged_records
    WHERE NOT is_valid
)
SELECT
    r.record_id,
    r.site_id,
    CASE WHEN NOT traceable THEN 'untraceable' WHEN v.record_id IS NULL THEN 'open' ELSE 'recovered' END AS status,
    v.record_id AS fixed_record_id,
    (epoch_us(v.received_at) - epoch_us(r.received_at)) / 3.6e9 AS hours_to_fix
FROM rejected r
LEFT JOIN (FROM judged_records WHERE is_valid AND patient_id <> 'P0000') v
    ON v.site_id = r.site_id AND v.patient_id = r.patient_id AND v.received_at > r.received_at
   AND CAST(v.admission_date AS DATE) = CAST(r.admission_date AS DATE)
QUALIFY row_number() OVER (PARTITION BY r.record_id ORDER BY v.received_at, v.record_id) = 1
