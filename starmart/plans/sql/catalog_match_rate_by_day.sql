WITH fact AS (
WITH songs AS (SELECT song_id, title, artist_id, year, duration FROM (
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
FROM p LEFT JOIN lk ON p.song = lk.title AND p.artist = lk.name AND p.length = lk.duration
)
SELECT CAST(epoch_ms(start_time) AS DATE) AS date, count(*) AS plays, count(song_id) AS matched,
       count(song_id)::DOUBLE / count(*) AS match_rate
FROM fact GROUP BY 1
