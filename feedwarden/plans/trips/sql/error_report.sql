-- uses: error_counts, schema_findings
WITH lacking AS (
    SELECT source_file, check_name, string_agg(column_name, ',' ORDER BY column_name) AS column_name, detail
    FROM schema_findings
    WHERE check_name = 'mandatory_columns_exist'
    GROUP BY ALL
), others AS (
    SELECT source_file, check_name, column_name, detail FROM schema_findings WHERE severity = 'error'
    UNION ALL BY NAME
    FROM error_counts
), entries AS (
    FROM lacking
    UNION ALL BY NAME
    FROM others ANTI JOIN lacking USING (source_file)
)
SELECT
    source_file,
    CAST(row_number() OVER (file ORDER BY check_name, column_name, detail) AS INT) AS entry_no,
    check_name,
    column_name,
    detail,
    affected_rows,
    count(*) OVER file AS error_categories,
    CAST(coalesce(sum(affected_rows) OVER file, 0) AS BIGINT) AS total_affected_rows
FROM entries SEMI JOIN trips USING (source_file)
WINDOW file AS (PARTITION BY source_file)
