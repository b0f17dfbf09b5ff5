-- uses: delivered_stays
SELECT *, min(received_at) OVER stay AS first_received_at, count(*) OVER stay AS times_delivered
FROM delivered_stays
WINDOW stay AS (PARTITION BY site_id, patient_id, admission_date, discharge_date)
QUALIFY row_number() OVER (stay ORDER BY received_at DESC, record_id DESC) = 1
