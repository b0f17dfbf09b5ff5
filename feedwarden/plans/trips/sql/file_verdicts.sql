-- uses: error_report, warning_counts
WITH warnings AS (
    SELECT source_file, count(*) AS categories, CAST(sum(affected_rows) AS BIGINT) AS affected
    FROM warning_counts
    ANTI JOIN (FROM error_report WHERE check_name = 'mandatory_columns_exist') USING (source_file)
    GROUP BY ALL
)
SELECT
    source_file,
    rows_read,
    coalesce(e.error_categories, 0) AS error_categories,
    coalesce(e.total_affected_rows, 0) AS total_affected_rows,
    coalesce(w.categories, 0) AS warning_categories,
    coalesce(w.affected, 0) AS warning_rows,
    e.entry_no IS NULL AS passed
FROM (SELECT source_file, count(*) AS rows_read FROM trips GROUP BY ALL)
LEFT JOIN (FROM error_report WHERE entry_no = 1) e USING (source_file)
LEFT JOIN warnings w USING (source_file)
