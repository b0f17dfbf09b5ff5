-- uses: trip_numbers
WITH cells AS (
    SELECT source_file, column_name, if(isfinite(value), value + 0, NULL) AS x,
           count(x) OVER (PARTITION BY source_file, column_name, x) AS copies
    FROM trip_numbers
)
SELECT
    source_file,
    column_name,
    count(*) - count(x) AS missing_rows,
    count(x) AS present_rows,
    count(DISTINCT x) AS distinct_values,
    min(x) AS min_value,
    max(x) AS max_value,
    avg(x) AS mean_value,
    first(x ORDER BY copies DESC, x) AS top_value,
    max(copies) AS top_rows
FROM cells
GROUP BY ALL
