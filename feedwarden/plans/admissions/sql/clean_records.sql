-- uses: published_deliveries
SELECT
    * EXCLUDE (name, diagnosis, ward, insurance),
    regexp_replace(COLUMNS(['name', 'diagnosis', 'ward', 'insurance']), '^([=+@-])', '''\1')
FROM processed_records
WHERE delivery_id IN (SELECT delivery_id FROM published_deliveries)
