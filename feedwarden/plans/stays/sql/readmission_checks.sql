-- uses: identified_stays
SELECT
    s.record_id,
    s.site_id,
    s.patient_id,
    s.readmission,
    max(e.discharged) AS previous_discharge,
    CAST(s.admitted - previous_discharge AS INT) AS days_since,
    coalesce(days_since BETWEEN 0 AND 30, false) AS within_30_days,
    within_30_days = s.readmission AS flag_agrees
FROM identified_stays s
LEFT JOIN identified_stays e
    ON e.site_id = s.site_id AND e.patient_id = s.patient_id
   AND e.admitted < s.admitted AND e.discharged <= s.admitted
GROUP BY s.record_id, s.site_id, s.patient_id, s.readmission, s.admitted
