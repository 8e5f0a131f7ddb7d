WITH row_build AS (WITH songs AS (SELECT song_id, title, artist_id, year, duration FROM (
    SELECT song_id, title, artist_id, TRY_CAST(year AS INTEGER) AS year,
           TRY_CAST(duration AS DECIMAL(18,5)) AS duration,
           row_number() OVER (PARTITION BY song_id ORDER BY source_file NULLS LAST, TRY_CAST(year AS INTEGER) NULLS LAST,
                              title NULLS LAST, artist_id NULLS LAST, TRY_CAST(duration AS DECIMAL(18,5)) NULLS LAST) AS rn
    FROM song_catalog WHERE song_id IS NOT NULL) WHERE rn = 1),
artists AS (SELECT artist_id, name, location, latitude, longitude FROM (
    SELECT artist_id, artist_name AS name, artist_location AS location,
           TRY_CAST(artist_latitude AS DECIMAL(18,5)) AS latitude, TRY_CAST(artist_longitude AS DECIMAL(18,5)) AS longitude,
           row_number() OVER (PARTITION BY artist_id ORDER BY source_file NULLS LAST, song_id NULLS LAST,
                              artist_name NULLS LAST, artist_location NULLS LAST,
                              TRY_CAST(artist_latitude AS DECIMAL(18,5)) NULLS LAST,
                              TRY_CAST(artist_longitude AS DECIMAL(18,5)) NULLS LAST) AS rn
    FROM song_catalog WHERE artist_id IS NOT NULL) WHERE rn = 1),
best AS (
    SELECT s.title, a.name, s.duration, min(s.song_id) AS song_id
    FROM songs s JOIN artists a ON s.artist_id = a.artist_id GROUP BY s.title, a.name, s.duration),
lk AS (SELECT b.title, b.name, b.duration, b.song_id, s.artist_id FROM best b JOIN songs s ON b.song_id = s.song_id),
p AS (SELECT * FROM (SELECT ts, CASE WHEN regexp_full_match(userId, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(userId) AS INTEGER) END AS userId, level, song, artist, TRY_CAST(length AS DECIMAL(18,5)) AS length,
           sessionId, TRY_CAST(itemInSession AS INTEGER) AS itemInSession, location, userAgent, firstName, lastName, gender
    FROM listen_log WHERE page = 'NextSong') WHERE ts IS NOT NULL AND userId IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY p.ts NULLS LAST, p.sessionId NULLS LAST, p.itemInSession NULLS LAST,
                          p.userId NULLS LAST, p.song NULLS LAST, p.artist NULLS LAST, p.length NULLS LAST,
                          p.level NULLS LAST) AS BIGINT) AS songplay_id,
       p.ts AS start_time, p.userId AS user_id, p.level, lk.song_id, lk.artist_id, p.sessionId AS session_id,
       p.location, p.userAgent AS user_agent
FROM p LEFT JOIN lk ON p.song = lk.title AND p.artist = lk.name AND p.length = lk.duration),
warehouse_build AS (WITH e AS (SELECT * FROM (SELECT artist, auth, firstName, gender, TRY_CAST(itemInSession AS INTEGER) AS itemInSession, lastName,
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
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, session_id NULLS FIRST, user_id NULLS FIRST,
                          song_id NULLS FIRST, artist_id NULLS FIRST, level NULLS FIRST, location NULLS FIRST,
                          user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent FROM j),
lake_build AS (
SELECT p.ts AS start_time, p.userId AS user_id, c.song_id, c.artist_id
FROM (SELECT *, CASE WHEN regexp_full_match(userId, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(userId) AS INTEGER) END AS user_number
      FROM listen_log WHERE page = 'NextSong') p
LEFT JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
WHERE p.ts IS NOT NULL AND p.user_number IS NOT NULL),
hourly_build AS (WITH p AS (SELECT *, epoch_ms(ts - ((ts % 1000) + 1000) % 1000) AS st FROM (SELECT ts, CASE WHEN regexp_full_match(userId, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(userId) AS INTEGER) END AS userId, level, song, artist, TRY_CAST(length AS DECIMAL(18,5)) AS length,
           sessionId, TRY_CAST(itemInSession AS INTEGER) AS itemInSession, location, userAgent, firstName, lastName, gender
    FROM listen_log WHERE page = 'NextSong')
           WHERE ts IS NOT NULL AND userId IS NOT NULL),
c AS (SELECT song_id, TRY_CAST(num_songs AS INTEGER) AS num_songs, artist_id,
       TRY_CAST(artist_latitude AS DECIMAL(18,5)) AS artist_latitude,
       TRY_CAST(artist_longitude AS DECIMAL(18,5)) AS artist_longitude,
       artist_location, artist_name, title, TRY_CAST(duration AS DECIMAL(18,5)) AS duration,
       TRY_CAST(year AS INTEGER) AS year FROM song_catalog)
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.st, '%Y-%m-%d %H:%M:%S')) AS songplay_id, p.st AS start_time,
       p.userId AS user_id, p.level, c.song_id, c.artist_id, p.sessionId AS session_id, p.location,
       p.userAgent AS user_agent
FROM p LEFT JOIN c ON p.song = c.title AND p.artist = c.artist_name AND round(p.length) = round(c.duration)),
builds AS (
SELECT 'row' AS build, CAST(epoch_ms(start_time) AS DATE) AS date, user_id, song_id, artist_id FROM row_build
UNION ALL SELECT 'warehouse', CAST(epoch_ms(start_time) AS DATE), user_id, song_id, artist_id FROM warehouse_build
UNION ALL SELECT 'lake', CAST(epoch_ms(start_time) AS DATE), CAST(trim(user_id) AS INTEGER), song_id, artist_id FROM lake_build
UNION ALL SELECT 'hourly', CAST(start_time AS DATE), user_id, song_id, artist_id FROM hourly_build)
SELECT build, date, count(*) AS songplays, count(artist_id) AS matched, count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs
FROM builds GROUP BY build, date
