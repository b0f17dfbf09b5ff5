-- uses: current_runs
WITH days AS (
    SELECT
        CAST(picked_at AS DATE) AS run_date,
        count(*) AS runs,
        count(succeeded_at) AS succeeded_runs,
        count(*) - count(succeeded_at) AS unfinished_runs,
        CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS bytes_picked,
        list_sort(list((epoch_us(succeeded_at) - epoch_us(picked_at)) / 1e6), 'ASC', 'NULLS LAST') AS seconds
    FROM current_runs
    WHERE picked_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (seconds),
    seconds[(succeeded_runs + 1) // 2] AS median_seconds,
    seconds[(19 * succeeded_runs + 19) // 20] AS p95_seconds,
    list_max(seconds) AS max_seconds
FROM days
