-- uses: trip_numbers
WITH numbers AS (
    FROM trip_numbers
    UNION ALL
    SELECT trip_id, source_file, 'trip_id', trip_id FROM trips
), counts AS (
    SELECT
        source_file,
        rule_id,
        count(value) AS checked_rows,
        count(value) FILTER (value < if(isnan(min_value), NULL, min_value)) AS below_rows,
        count(value) FILTER (value > if(isnan(max_value), NULL, max_value)) AS above_rows,
        count(value) FILTER (NOT list_contains(allowed_values, value)) AS outside_rows
    FROM numbers JOIN audit_rules USING (column_name)
    GROUP BY ALL
)
SELECT
    source_file,
    rule_id,
    column_name,
    severity,
    CASE WHEN checked_rows IS NULL THEN 'skipped'
         WHEN greatest(below_rows, above_rows, outside_rows) > 0 THEN 'violated'
         ELSE 'passed' END AS status,
    checked_rows,
    below_rows,
    above_rows,
    outside_rows
FROM (FROM (SELECT DISTINCT source_file FROM trips), audit_rules)
LEFT JOIN counts USING (source_file, rule_id)
