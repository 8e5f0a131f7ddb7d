WITH p AS (SELECT userId, ts, sessionId, itemInSession, level FROM listen_log
           WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''),
o AS (SELECT *,
        lag(level) OVER w AS prev,
        first_value(level) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS fl,
        last_value(level) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS ll
      FROM p WINDOW w AS (PARTITION BY userId ORDER BY ts NULLS LAST, sessionId NULLS LAST, itemInSession NULLS LAST,
                                                       level NULLS LAST))
SELECT userId, count(*) FILTER (WHERE prev IS NOT NULL AND level <> prev) AS changes, any_value(fl) AS first_level,
       any_value(ll) AS last_level, min(ts) FILTER (WHERE prev IS NOT NULL AND level <> prev) AS first_change_ts
FROM o GROUP BY userId HAVING count(*) FILTER (WHERE prev IS NOT NULL AND level <> prev) > 0
