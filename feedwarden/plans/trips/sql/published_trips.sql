-- uses: enriched_trips, file_periods, error_report
SELECT period, t.*
FROM enriched_trips t
JOIN file_periods USING (source_file)
WHERE source_file NOT IN (SELECT source_file FROM error_report)
