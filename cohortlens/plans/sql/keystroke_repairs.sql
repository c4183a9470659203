WITH ev AS (SELECT * FROM keystrokes QUALIFY row_number() OVER (PARTITION BY session_id, seq
          ORDER BY received_at, ts NULLS FIRST, kind NULLS FIRST, key NULLS FIRST, ctrl NULLS FIRST, meta NULLS FIRST,
                   pos NULLS FIRST, text NULLS FIRST) = 1),
starts AS (SELECT session_id, min(ts) AS start_ts FROM ev WHERE kind = 'input' GROUP BY session_id),
prompts AS (SELECT session_id, min(prompt) AS prompt FROM typing_sessions GROUP BY session_id),
kept AS (SELECT * FROM ev JOIN prompts USING (session_id) JOIN starts USING (session_id)
         WHERE ts < start_ts + INTERVAL 60 SECOND),
finals AS (SELECT session_id, coalesce(arg_max(coalesce(text, ''), seq), '') AS final FROM kept WHERE kind = 'input' GROUP BY ALL),
errors AS (SELECT session_id, seq, ts, pos, CASE WHEN pos >= 0 THEN substring(prompt, pos + 1, 1) ELSE '' END AS expected,
                  CASE WHEN pos >= 0 THEN substring(final, pos + 1, 1) ELSE '' END AS found
           FROM kept JOIN finals USING (session_id)
           WHERE kind = 'keydown' AND length(key) = 1 AND NOT ctrl AND NOT meta AND pos IS NOT NULL
             AND key <> CASE WHEN pos >= 0 THEN substring(prompt, pos + 1, 1) ELSE '' END),
times AS (SELECT e.session_id, e.seq, (epoch_us(arg_min(k.ts, k.seq)) - epoch_us(e.ts)) / 1e6 AS seconds
          FROM errors e JOIN kept k ON k.session_id = e.session_id AND k.seq > e.seq AND k.kind = 'input'
            AND substring(k.text, e.pos + 1, 1) = e.expected
          WHERE e.found <> '' AND e.found = e.expected GROUP BY e.session_id, e.seq, e.ts)
SELECT f.session_id, count(e.seq) AS errors, count(*) FILTER (WHERE found <> '' AND found = expected) AS repaired,
       count(*) FILTER (WHERE found <> '' AND found <> expected) AS left_in, count(*) FILTER (WHERE found = '') AS removed,
       median(seconds) AS median_seconds
FROM finals f LEFT JOIN errors e USING (session_id) LEFT JOIN times t ON t.session_id = e.session_id AND t.seq = e.seq
GROUP BY f.session_id
