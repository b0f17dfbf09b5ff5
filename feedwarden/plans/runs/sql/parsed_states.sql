WITH documents AS (
    SELECT DISTINCT *, try_cast(state_json AS JSON) AS document FROM run_states
), fields AS (
    SELECT state_id, path, json_type(document, path) AS kind, document ->> path AS value
    FROM documents, unnest([
        '$.status', '$.archived_source_file', '$.processed_csv_path', '$.source_snapshot.path',
        '$.source_snapshot.size_bytes', '$.source_snapshot.modified_at_ns', '$.source_snapshot.sha256'
    ]) AS paths(path)
    WHERE (document ->> '$.status') IN ('picked', 'succeeded')
), typed AS (
    SELECT state_id, split_part(path, '.', -1) AS field,
           if(kind = 'VARCHAR', value, NULL) AS word,
           if(kind LIKE '%BIGINT', try_cast(value AS BIGINT), NULL) AS number
    FROM fields
)
SELECT
    state_id,
    run_id,
    saved_at,
    max(word) FILTER (field = 'status') AS status,
    max(word) FILTER (field = 'path') AS file_path,
    max(number) FILTER (field = 'size_bytes') AS size_bytes,
    make_timestamp(max(number) FILTER (field = 'modified_at_ns') // 1000) AS modified_at,
    max(word) FILTER (field = 'sha256') AS sha256,
    max(word) FILTER (field = 'archived_source_file') AS archived_source_file,
    max(word) FILTER (field = 'processed_csv_path') AS processed_csv_path
FROM documents LEFT JOIN typed USING (state_id)
GROUP BY state_id, run_id, saved_at
