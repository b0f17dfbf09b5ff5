-- uses: clean_records
SELECT
    admission_date[:7] AS admission_month,
    count(*) AS row_count,
    count(DISTINCT delivery_id) AS deliveries,
    sum(cost_eur) AS total_cost_eur,
    count(*) FILTER (readmission) AS readmissions,
    CAST(sum(length(name) + length(diagnosis) + length(ward) + length(insurance)) AS BIGINT) AS text_chars
FROM clean_records
GROUP BY ALL
