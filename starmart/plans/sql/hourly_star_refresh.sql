WITH p AS (SELECT *, epoch_ms(ts - ((ts % 1000) + 1000) % 1000) AS st FROM (SELECT ts, CASE WHEN regexp_full_match(userId, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(userId) AS INTEGER) END AS userId, level, song, artist, TRY_CAST(length AS DECIMAL(18,5)) AS length,
           sessionId, TRY_CAST(itemInSession AS INTEGER) AS itemInSession, location, userAgent, firstName, lastName, gender
    FROM listen_log WHERE page = 'NextSong' AND source_file = 'log_data/2025/11/2025-11-15-events.json')
           WHERE ts IS NOT NULL AND userId IS NOT NULL AND sessionId IS NOT NULL),
c AS (SELECT song_id, TRY_CAST(num_songs AS INTEGER) AS num_songs, artist_id,
       TRY_CAST(artist_latitude AS DECIMAL(18,5)) AS artist_latitude,
       TRY_CAST(artist_longitude AS DECIMAL(18,5)) AS artist_longitude,
       artist_location, artist_name, title, TRY_CAST(duration AS DECIMAL(18,5)) AS duration,
       TRY_CAST(year AS INTEGER) AS year FROM song_catalog)
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.st, '%Y-%m-%d %H:%M:%S')) AS songplay_id, p.st AS start_time,
       p.userId AS user_id, p.level, c.song_id, c.artist_id, p.sessionId AS session_id, p.location,
       p.userAgent AS user_agent
FROM p LEFT JOIN c ON p.song = c.title AND p.artist = c.artist_name AND round(p.length) = round(c.duration)
