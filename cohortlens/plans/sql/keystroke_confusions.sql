WITH ev AS (SELECT * FROM keystrokes QUALIFY row_number() OVER (PARTITION BY session_id, seq
          ORDER BY received_at, ts NULLS FIRST, kind NULLS FIRST, key NULLS FIRST, ctrl NULLS FIRST, meta NULLS FIRST,
                   pos NULLS FIRST, text NULLS FIRST) = 1),
starts AS (SELECT session_id, min(ts) AS start_ts FROM ev WHERE kind = 'input' GROUP BY session_id),
prompts AS (SELECT session_id, min(prompt) AS prompt FROM typing_sessions GROUP BY session_id),
typed AS (SELECT CASE WHEN pos >= 0 AND pos < length(prompt) THEN substring(prompt, pos + 1, 1) ELSE '' END AS expected,
                 key AS typed
          FROM ev JOIN prompts USING (session_id) LEFT JOIN starts USING (session_id)
          WHERE (start_ts IS NULL OR ts < start_ts + INTERVAL 60 SECOND) AND kind = 'keydown' AND pos IS NOT NULL
            AND length(key) = 1 AND NOT ctrl AND NOT meta)
SELECT expected, typed, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY expected) AS share
FROM typed GROUP BY expected, typed
