-- log: prompt_feed
SELECT DISTINCT * EXCLUDE (delivery_id, received_at) FROM logged
