-- uses: judged_records
WITH outcomes AS (
    SELECT *, list_contains(string_split(failed_rules, ','), rule_name) AS broken
    FROM judged_records,
         unnest(['gender', 'readmission', 'patient', 'doctor', 'age', 'cost', 'dates', 'required_text'])
             AS rules(rule_name)
)
SELECT
    site_id,
    rule_name,
    count(*) AS total_rows,
    count(*) FILTER (broken) AS failed_rows,
    count(*) FILTER (failed_rules = rule_name) AS sole_failure_rows,
    count(DISTINCT delivery_id) FILTER (broken) AS failed_deliveries,
    failed_rows / total_rows AS failed_share,
    rank() OVER (PARTITION BY rule_name ORDER BY failed_share DESC) AS site_rank
FROM outcomes
GROUP BY site_id, rule_name
