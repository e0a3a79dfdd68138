WITH firsts AS (
  SELECT *, json_extract_string(keys, '$.PK.S') AS PK, json_extract_string(keys, '$.SK.S') AS SK FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY arrived_at, seq) AS rn FROM item_changes
  ) WHERE rn = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY PK, SK ORDER BY seq DESC, record_id DESC) AS back, count(*) OVER (PARTITION BY PK, SK) AS changes
  FROM firsts WHERE PK IS NOT NULL AND SK IS NOT NULL AND (event_name = 'REMOVE' OR new_image IS NOT NULL)
)
SELECT PK, SK, record_id, seq, created_at AS changed_at, changes, new_image AS image
FROM ranked WHERE back = 1 AND event_name <> 'REMOVE'
