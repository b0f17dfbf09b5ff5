-- uses: published_deliveries
WITH latest AS (
    SELECT *, regexp_replace(split_part(source_file, '/', -1), '(.)\.[^.]+$', '\1') AS stem
    FROM published_deliveries
    QUALIFY row_number() OVER (PARTITION BY stem ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT
    stem || unnest(['_clean.csv', '_invalid.csv', '_summary.json']) AS object_name,
    unnest(['clean', 'invalid', 'summary']) AS kind,
    delivery_id,
    unnest([output_rows, invalid_rows, 1]) AS row_count
FROM latest
