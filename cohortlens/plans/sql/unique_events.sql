SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id, seq
    ORDER BY received_at NULLS LAST, ts NULLS LAST, kind NULLS LAST, key NULLS LAST, ctrl NULLS LAST, meta NULLS LAST,
             pos NULLS LAST, text NULLS LAST) AS rn
  FROM keystrokes) WHERE rn = 1
