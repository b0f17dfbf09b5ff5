SELECT
    file_path,
    split_part(file_path, '/', -1) AS file_name,
    lower(regexp_extract(file_name, '.(\.[^.]+)$', 1)) AS extension,
    octet_length(file_bytes) AS size_bytes,
    modified_at,
    sha256(file_bytes) AS sha256
FROM landing_files
