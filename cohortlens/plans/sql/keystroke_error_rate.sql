WITH ev AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY session_id, seq
          ORDER BY received_at, ts NULLS FIRST, kind NULLS FIRST, key NULLS FIRST, ctrl NULLS FIRST, meta NULLS FIRST,
                   pos NULLS FIRST, text NULLS FIRST) AS rn FROM keystrokes) WHERE rn = 1),
starts AS (SELECT session_id, min(ts) AS start_ts FROM ev WHERE kind = 'input' GROUP BY session_id),
clipped AS (SELECT e.*, s.start_ts FROM ev e LEFT JOIN starts s ON e.session_id = s.session_id
            WHERE s.start_ts IS NULL OR e.ts < s.start_ts + INTERVAL 60 SECOND),
errs AS (SELECT c.session_id, count(*) AS keystrokes,
               count(*) FILTER (WHERE c.pos >= length(p.prompt) OR c.key <> substring(p.prompt, c.pos + 1, 1)) AS errors
        FROM clipped c JOIN typing_sessions p ON c.session_id = p.session_id
        WHERE c.kind = 'keydown' AND length(c.key) = 1 AND NOT c.ctrl AND NOT c.meta GROUP BY c.session_id),
sess AS (SELECT DISTINCT session_id FROM clipped WHERE session_id IN (SELECT session_id FROM typing_sessions))
SELECT s.session_id, coalesce(e.keystrokes, 0)::BIGINT AS keystrokes, coalesce(e.errors, 0)::BIGINT AS errors,
       CASE WHEN coalesce(e.keystrokes, 0) > 0 THEN e.errors / e.keystrokes ELSE 0.0 END AS rate
FROM sess s LEFT JOIN errs e ON s.session_id = e.session_id
