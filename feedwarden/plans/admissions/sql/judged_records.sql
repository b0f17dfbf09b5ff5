-- uses: record_verdicts
SELECT n.*, a.site_id, a.source_file, a.received_at, failed_rules, is_valid
FROM normalized_records n
JOIN record_verdicts USING (record_id)
JOIN admissions a USING (record_id)
