-- uses: identified_stays
WITH marked AS (
    SELECT *, max(discharged) OVER (
        PARTITION BY site_id, patient_id ORDER BY admitted, discharged
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS occupied_until
    FROM identified_stays
), numbered AS (
    SELECT *, sum(if(admitted <= occupied_until, 0, 1)) OVER (
        PARTITION BY site_id, patient_id ORDER BY admitted, discharged
    ) AS episode
    FROM marked
)
SELECT
    site_id,
    patient_id,
    min(admitted) AS episode_start,
    max(discharged) AS episode_end,
    count(*) AS stays,
    CAST(sum(length_of_stay_days) AS BIGINT) - (episode_end - episode_start) AS double_counted_days
FROM numbered
GROUP BY site_id, patient_id, episode
