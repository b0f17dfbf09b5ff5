-- uses: judged_records
WITH RECURSIVE visits AS (
    SELECT DISTINCT site_id, patient_id, lower(name) AS name, gender, CAST(admission_date AS DATE) AS day
    FROM judged_records
    WHERE is_valid AND patient_id <> 'P0000'
), links AS (
    SELECT DISTINCT site_id, a.patient_id, b.patient_id AS other
    FROM visits a JOIN visits b USING (site_id, name, gender, day)
), reachable AS (
    FROM links
    UNION
    SELECT r.site_id, r.patient_id, l.other
    FROM reachable r JOIN links l ON l.site_id = r.site_id AND l.patient_id = r.other
)
SELECT site_id, patient_id, min(other) AS master_patient_id, count(*) AS cluster_size
FROM reachable
GROUP BY ALL
