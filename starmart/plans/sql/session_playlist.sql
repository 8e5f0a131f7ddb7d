WITH a AS (SELECT userId, sessionId, itemInSession, "user", artist, song FROM (
    SELECT *, row_number() OVER (PARTITION BY userId, sessionId, itemInSession
        ORDER BY source_file DESC NULLS LAST, ts_num DESC NULLS LAST, artist DESC NULLS LAST, song DESC NULLS LAST,
                 length DESC NULLS LAST) AS rn
    FROM (SELECT CASE WHEN regexp_full_match(sessionId, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(sessionId) AS BIGINT) END AS sessionId,
           CASE WHEN regexp_full_match(itemInSession, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(itemInSession) AS INTEGER) END AS itemInSession,
           CASE WHEN regexp_full_match(userId, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(userId) AS BIGINT) END AS userId,
           NULLIF(artist, '') AS artist, NULLIF(song, '') AS song, NULLIF(length, '') AS length,
           coalesce(NULLIF(firstName, ''), '') || ' ' || coalesce(NULLIF(lastName, ''), '') AS "user",
           source_file,
           CASE WHEN regexp_full_match(ts, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(ts) AS BIGINT) END AS ts_num
    FROM session_events WHERE artist IS NOT NULL AND artist <> '') WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL AND userId IS NOT NULL) WHERE rn = 1),
k AS (SELECT userId, sessionId FROM a GROUP BY userId, sessionId ORDER BY count(*) DESC, userId, sessionId LIMIT 1)
SELECT a.itemInSession, a.artist, a.song, a."user" FROM a JOIN k ON a.userId = k.userId AND a.sessionId = k.sessionId
ORDER BY a.itemInSession
