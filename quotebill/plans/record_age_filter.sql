SELECT record_id, seq, created_at, arrived_at, event_name,
  CAST(floor(date_diff('microsecond', created_at, arrived_at) / 1000000) AS BIGINT) AS age_seconds
FROM item_changes
WHERE date_diff('microsecond', created_at, arrived_at) <= 86400000000
