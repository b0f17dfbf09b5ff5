-- uses: delivery_summaries
SELECT DISTINCT delivery_id, site_id, source_file, received_at, output_rows, invalid_rows
FROM delivery_summaries JOIN admissions USING (delivery_id)
WHERE failure IS NULL
