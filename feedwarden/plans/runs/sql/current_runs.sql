-- uses: parsed_states
SELECT
    * EXCLUDE (state_id, saved_at) REPLACE (coalesce(status, 'unknown') AS status),
    min(saved_at) FILTER (s.status = 'picked') OVER run AS picked_at,
    min(saved_at) FILTER (s.status = 'succeeded') OVER run AS succeeded_at,
    count(*) FILTER (s.status IS NULL) OVER run AS corrupt_states
FROM parsed_states s
WINDOW run AS (PARTITION BY run_id)
QUALIFY row_number() OVER (run ORDER BY s.status IS NULL, saved_at DESC, s.status DESC, state_id DESC) = 1
