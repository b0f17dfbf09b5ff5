-- uses: stable_files
SELECT file_path, modified_at, size_bytes
FROM stable_files
WHERE file_path LIKE '%.csv' AND file_path NOT LIKE '%/%'
ORDER BY modified_at, file_path
LIMIT 1
