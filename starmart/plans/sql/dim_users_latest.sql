WITH q AS (SELECT * FROM (SELECT ts, CASE WHEN regexp_full_match(userId, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(userId) AS INTEGER) END AS userId, level, song, artist, TRY_CAST(length AS DECIMAL(18,5)) AS length,
           sessionId, TRY_CAST(itemInSession AS INTEGER) AS itemInSession, location, userAgent, firstName, lastName, gender
    FROM listen_log WHERE page = 'NextSong') WHERE userId IS NOT NULL),
f AS (SELECT userId, firstName, lastName, gender, row_number() OVER (PARTITION BY userId
        ORDER BY ts NULLS LAST, sessionId NULLS LAST, itemInSession NULLS LAST, firstName, lastName, gender, level) AS rn FROM q),
l AS (SELECT userId, level, row_number() OVER (PARTITION BY userId
        ORDER BY ts DESC NULLS FIRST, sessionId DESC NULLS FIRST, itemInSession DESC NULLS FIRST, level DESC) AS rn FROM q)
SELECT f.userId AS user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM f JOIN l ON f.userId = l.userId WHERE f.rn = 1 AND l.rn = 1
