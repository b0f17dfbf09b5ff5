-- uses: row_errors
SELECT source_file, column_name, detail, check_name, count(*) AS affected_rows
FROM row_errors
GROUP BY ALL
