-- Responses landed more than an hour after the fetch.
SELECT DISTINCT response_id, url, fetched_at, landed_at,
  CAST(floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM feed_responses
WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000
