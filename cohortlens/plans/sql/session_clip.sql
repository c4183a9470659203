WITH ev AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY session_id, seq
          ORDER BY received_at, ts NULLS FIRST, kind NULLS FIRST, key NULLS FIRST, ctrl NULLS FIRST, meta NULLS FIRST,
                   pos NULLS FIRST, text NULLS FIRST) AS rn FROM keystrokes) WHERE rn = 1),
starts AS (SELECT session_id, min(ts) AS start_ts FROM ev WHERE kind = 'input' GROUP BY session_id),
clipped AS (SELECT e.*, s.start_ts FROM ev e LEFT JOIN starts s ON e.session_id = s.session_id
            WHERE s.start_ts IS NULL OR e.ts < s.start_ts + INTERVAL 60 SECOND)
SELECT session_id, seq, ts, kind, key, ctrl, meta, pos, text, start_ts FROM clipped
