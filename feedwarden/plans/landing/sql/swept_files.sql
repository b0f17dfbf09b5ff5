-- uses: file_manifest, current_runs
WITH matches AS (
    SELECT
        file_path,
        f.sha256,
        run_id,
        r.sha256 = f.sha256 AND r.size_bytes = f.size_bytes AND r.modified_at = f.modified_at AS exact,
        CASE WHEN exact AND status = 'succeeded' THEN 1
             WHEN exact THEN 2
             WHEN r.sha256 = f.sha256 THEN 3
             WHEN run_id IS NOT NULL THEN 4
             ELSE 5 END AS distance
    FROM file_manifest f LEFT JOIN current_runs r USING (file_path)
    WHERE extension = '.csv' AND file_path NOT LIKE '%/%'
)
SELECT
    file_path,
    sha256,
    ['done', 'unfinished', 'dropped_again', 'changed', 'new'][distance] AS verdict,
    run_id,
    distance > 1 AS needs_run
FROM matches
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY distance, run_id DESC) = 1
