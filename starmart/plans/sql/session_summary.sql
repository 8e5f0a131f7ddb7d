SELECT sessionId, count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS users,
       min(ts) AS first_ts, max(ts) AS last_ts, CAST(sum(length) AS DOUBLE) AS seconds
FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL AND sessionId IS NOT NULL GROUP BY sessionId
