WITH ranked AS (SELECT k.*, row_number() OVER (PARTITION BY k.session_id, k.seq ORDER BY k.received_at) AS copy,
                       k.session_id IN (SELECT session_id FROM typing_sessions) AS known
                FROM keystrokes k),
reasons AS (SELECT session_id, seq, received_at,
  CASE WHEN copy > 1 THEN 'duplicate'
       WHEN kind IS NULL OR kind NOT IN ('keydown', 'input') THEN 'bad_kind'
       WHEN (kind = 'keydown' AND (key IS NULL OR ctrl IS NULL OR meta IS NULL OR pos IS NULL))
         OR (kind = 'input' AND text IS NULL) THEN 'missing_field'
       WHEN NOT known THEN 'unknown_session'
       WHEN seq < 0 OR coalesce(pos < 0, false) THEN 'bad_number' END AS reason
  FROM ranked)
SELECT * FROM reasons WHERE reason IS NOT NULL
