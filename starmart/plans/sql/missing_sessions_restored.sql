WITH lines AS (
SELECT * FROM (SELECT CASE WHEN regexp_full_match(userId, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(userId) AS INTEGER) END AS user_id,
                      ts, itemInSession, page, source_file, sessionId FROM listen_log)
WHERE user_id IS NOT NULL AND ts IS NOT NULL),
known AS (SELECT user_id, ts, min(sessionId) AS low, max(sessionId) AS high FROM lines WHERE sessionId IS NOT NULL GROUP BY user_id, ts),
missing AS (SELECT * FROM lines WHERE sessionId IS NULL),
sides AS (
SELECT m.*, b.low AS b_low, b.high AS b_high, a.low AS a_low, a.high AS a_high
FROM missing m ASOF LEFT JOIN known b ON m.user_id = b.user_id AND m.ts >= b.ts
ASOF LEFT JOIN known a ON m.user_id = a.user_id AND m.ts <= a.ts)
SELECT user_id, ts, itemInSession, page, source_file, CASE WHEN b_low = b_high AND a_low = a_high AND b_low = a_low THEN b_low END AS session_id
FROM sides
