WITH e AS (SELECT * FROM (SELECT artist, auth, firstName, gender, TRY_CAST(itemInSession AS INTEGER) AS itemInSession, lastName,
       TRY_CAST(length AS DECIMAL(18,5)) AS length, level, location, method, page,
       TRY_CAST(registration AS DECIMAL(18,0)) AS registration, sessionId, song,
       TRY_CAST(status AS SMALLINT) AS status, ts, userAgent,
       CASE WHEN regexp_full_match(userId, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(userId) AS INTEGER) END AS userId FROM listen_log) WHERE ts IS NOT NULL AND userId IS NOT NULL),
c AS (SELECT song_id, TRY_CAST(num_songs AS INTEGER) AS num_songs, artist_id,
       TRY_CAST(artist_latitude AS DECIMAL(18,5)) AS artist_latitude,
       TRY_CAST(artist_longitude AS DECIMAL(18,5)) AS artist_longitude,
       artist_location, artist_name, title, TRY_CAST(duration AS DECIMAL(18,5)) AS duration,
       TRY_CAST(year AS INTEGER) AS year FROM song_catalog),
j AS (SELECT DISTINCT e.ts AS start_time, e.userId AS user_id, e.level, c.song_id, c.artist_id, e.sessionId AS session_id,
             e.location, e.userAgent AS user_agent
      FROM e LEFT JOIN c ON e.song = c.title AND e.artist = c.artist_name AND round(e.length) = round(c.duration))
SELECT 'users' AS reference, count(*) AS rows, count_if(k IS NULL) AS nulls, count_if(k IS NOT NULL AND n IS NULL) AS orphans,
       count_if(coalesce(n, 0) > 1) AS repeated, count_if(k IS NOT NULL AND n IS DISTINCT FROM 1) = 0 AS passed
FROM (SELECT user_id AS k FROM j) LEFT JOIN (SELECT userId AS d, count(*) AS n FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM e WHERE page = 'NextSong') GROUP BY d) ON k = d
UNION ALL
SELECT 'songs' AS reference, count(*) AS rows, count_if(k IS NULL) AS nulls, count_if(k IS NOT NULL AND n IS NULL) AS orphans,
       count_if(coalesce(n, 0) > 1) AS repeated, count_if(k IS NOT NULL AND n IS DISTINCT FROM 1) = 0 AS passed
FROM (SELECT song_id AS k FROM j) LEFT JOIN (SELECT song_id AS d, count(*) AS n FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM c WHERE song_id IS NOT NULL) GROUP BY d) ON k = d
UNION ALL
SELECT 'artists' AS reference, count(*) AS rows, count_if(k IS NULL) AS nulls, count_if(k IS NOT NULL AND n IS NULL) AS orphans,
       count_if(coalesce(n, 0) > 1) AS repeated, count_if(k IS NOT NULL AND n IS DISTINCT FROM 1) = 0 AS passed
FROM (SELECT artist_id AS k FROM j) LEFT JOIN (SELECT artist_id AS d, count(*) AS n FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM c WHERE artist_id IS NOT NULL) GROUP BY d) ON k = d
UNION ALL
SELECT 'time' AS reference, count(*) AS rows, count_if(k IS NULL) AS nulls, count_if(k IS NOT NULL AND n IS NULL) AS orphans,
       count_if(coalesce(n, 0) > 1) AS repeated, count_if(k IS NOT NULL AND n IS DISTINCT FROM 1) = 0 AS passed
FROM (SELECT start_time // 1000 AS k FROM j) LEFT JOIN (SELECT second AS d, count(*) AS n FROM (SELECT DISTINCT ts // 1000 AS second FROM listen_log WHERE ts IS NOT NULL) GROUP BY d) ON k = d
