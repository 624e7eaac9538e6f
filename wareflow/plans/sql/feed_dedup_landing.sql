-- One landing row per response id.
SELECT response_id, url, fetched_at, landed_at, http_status, content_type, body
FROM feed_responses
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY landed_at) = 1
