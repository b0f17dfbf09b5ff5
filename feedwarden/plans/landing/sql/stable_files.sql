SELECT
    file_path,
    modified_at,
    octet_length(file_bytes) AS size_bytes,
    (epoch_us(max(modified_at) OVER ()) - epoch_us(modified_at)) / 1e6 AS age_seconds
FROM landing_files
QUALIFY size_bytes BETWEEN 1 AND 52428800 AND age_seconds >= 15
