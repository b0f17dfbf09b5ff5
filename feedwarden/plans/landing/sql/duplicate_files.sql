SELECT
    file_path,
    first_value(file_path) OVER (content ORDER BY modified_at, file_path) AS original_path,
    sha256(file_bytes) AS sha256,
    octet_length(file_bytes) AS size_bytes,
    count(*) OVER content AS group_files
FROM landing_files
WHERE octet_length(file_bytes) > 0
WINDOW content AS (PARTITION BY file_bytes)
QUALIFY file_path <> original_path
