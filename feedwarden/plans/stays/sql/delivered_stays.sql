-- uses: published_deliveries
SELECT site_id, received_at, p.*
FROM processed_records p JOIN published_deliveries USING (delivery_id)
