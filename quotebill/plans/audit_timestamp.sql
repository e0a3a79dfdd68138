SELECT record_id, created_at,
  strftime(timezone('America/New_York', timezone('UTC', created_at)), '%Y-%m-%d %H:%M:%S.%f') AS audit_sk
FROM item_changes
