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
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, session_id NULLS FIRST, user_id NULLS FIRST,
                          song_id NULLS FIRST, artist_id NULLS FIRST, level NULLS FIRST, location NULLS FIRST,
                          user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent FROM j
