WITH songs0 AS (SELECT song_id, title, artist_id, year, duration FROM (
    SELECT song_id, title, artist_id, TRY_CAST(year AS INTEGER) AS year,
           TRY_CAST(duration AS DECIMAL(18,5)) AS duration,
           row_number() OVER (PARTITION BY song_id ORDER BY source_file NULLS LAST, TRY_CAST(year AS INTEGER) NULLS LAST,
                              title NULLS LAST, artist_id NULLS LAST, TRY_CAST(duration AS DECIMAL(18,5)) NULLS LAST) AS rn
    FROM song_catalog WHERE song_id IS NOT NULL AND year = 0) WHERE rn = 1),
songs1 AS (SELECT song_id, title, artist_id, year, duration FROM (
    SELECT song_id, title, artist_id, TRY_CAST(year AS INTEGER) AS year,
           TRY_CAST(duration AS DECIMAL(18,5)) AS duration,
           row_number() OVER (PARTITION BY song_id ORDER BY source_file NULLS LAST, TRY_CAST(year AS INTEGER) NULLS LAST,
                              title NULLS LAST, artist_id NULLS LAST, TRY_CAST(duration AS DECIMAL(18,5)) NULLS LAST) AS rn
    FROM song_catalog WHERE song_id IS NOT NULL AND year <> 0) WHERE rn = 1),
artists0 AS (SELECT artist_id, name, location, latitude, longitude FROM (
    SELECT artist_id, artist_name AS name, artist_location AS location,
           TRY_CAST(artist_latitude AS DECIMAL(18,5)) AS latitude, TRY_CAST(artist_longitude AS DECIMAL(18,5)) AS longitude,
           row_number() OVER (PARTITION BY artist_id ORDER BY source_file NULLS LAST, song_id NULLS LAST,
                              artist_name NULLS LAST, artist_location NULLS LAST,
                              TRY_CAST(artist_latitude AS DECIMAL(18,5)) NULLS LAST,
                              TRY_CAST(artist_longitude AS DECIMAL(18,5)) NULLS LAST) AS rn
    FROM song_catalog WHERE artist_id IS NOT NULL AND year = 0) WHERE rn = 1),
artists1 AS (SELECT artist_id, name, location, latitude, longitude FROM (
    SELECT artist_id, artist_name AS name, artist_location AS location,
           TRY_CAST(artist_latitude AS DECIMAL(18,5)) AS latitude, TRY_CAST(artist_longitude AS DECIMAL(18,5)) AS longitude,
           row_number() OVER (PARTITION BY artist_id ORDER BY source_file NULLS LAST, song_id NULLS LAST,
                              artist_name NULLS LAST, artist_location NULLS LAST,
                              TRY_CAST(artist_latitude AS DECIMAL(18,5)) NULLS LAST,
                              TRY_CAST(artist_longitude AS DECIMAL(18,5)) NULLS LAST) AS rn
    FROM song_catalog WHERE artist_id IS NOT NULL AND year <> 0) WHERE rn = 1),
songs AS (SELECT * FROM songs0 UNION ALL SELECT * FROM songs1 WHERE song_id NOT IN (SELECT song_id FROM songs0)),
artists AS (SELECT * FROM artists0 UNION ALL SELECT * FROM artists1 WHERE artist_id NOT IN (SELECT artist_id FROM artists0)),
lk0 AS (SELECT s.title, a.name, s.duration, min(struct_pack(s := s.song_id, a := s.artist_id)) AS m FROM songs0 s JOIN artists0 a ON s.artist_id = a.artist_id GROUP BY ALL),
lk1 AS (SELECT s.title, a.name, s.duration, min(struct_pack(s := s.song_id, a := s.artist_id)) AS m FROM songs s JOIN artists a ON s.artist_id = a.artist_id GROUP BY ALL),
p AS (SELECT * FROM (SELECT ts, CASE WHEN regexp_full_match(userId, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(userId) AS INTEGER) END AS userId, level, song, artist, TRY_CAST(length AS DECIMAL(18,5)) AS length,
           sessionId, TRY_CAST(itemInSession AS INTEGER) AS itemInSession, location, userAgent, firstName, lastName, gender
    FROM listen_log WHERE page = 'NextSong') WHERE ts IS NOT NULL AND userId IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY p.ts NULLS LAST, p.sessionId NULLS LAST, p.itemInSession NULLS LAST,
                          p.userId NULLS LAST, p.song NULLS LAST, p.artist NULLS LAST, p.length NULLS LAST,
                          p.level NULLS LAST) AS BIGINT) AS songplay_id,
       p.ts AS start_time, p.userId AS user_id, p.level, coalesce(lk0.m, lk1.m).s AS song_id, coalesce(lk0.m, lk1.m).a AS artist_id, p.sessionId AS session_id,
       p.location, p.userAgent AS user_agent
FROM p LEFT JOIN lk0 ON p.song = lk0.title AND p.artist = lk0.name AND p.length = lk0.duration
LEFT JOIN lk1 ON p.song = lk1.title AND p.artist = lk1.name AND p.length = lk1.duration
