WITH songs AS (SELECT song_id, title, artist_id, year, duration FROM (
    SELECT song_id, title, artist_id, TRY_CAST(year AS INTEGER) AS year,
           TRY_CAST(duration AS DECIMAL(18,5)) AS duration,
           row_number() OVER (PARTITION BY song_id ORDER BY source_file NULLS LAST, TRY_CAST(year AS INTEGER) NULLS LAST,
                              title NULLS LAST, artist_id NULLS LAST, TRY_CAST(duration AS DECIMAL(18,5)) NULLS LAST) AS rn
    FROM song_catalog WHERE song_id IS NOT NULL) WHERE rn = 1), artists AS (SELECT artist_id, name, location, latitude, longitude FROM (
    SELECT artist_id, artist_name AS name, artist_location AS location,
           TRY_CAST(artist_latitude AS DECIMAL(18,5)) AS latitude, TRY_CAST(artist_longitude AS DECIMAL(18,5)) AS longitude,
           row_number() OVER (PARTITION BY artist_id ORDER BY source_file NULLS LAST, song_id NULLS LAST,
                              artist_name NULLS LAST, artist_location NULLS LAST,
                              TRY_CAST(artist_latitude AS DECIMAL(18,5)) NULLS LAST,
                              TRY_CAST(artist_longitude AS DECIMAL(18,5)) NULLS LAST) AS rn
    FROM song_catalog WHERE artist_id IS NOT NULL) WHERE rn = 1),
heard AS (SELECT DISTINCT song, artist, length FROM (SELECT ts, CASE WHEN regexp_full_match(userId, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(userId) AS INTEGER) END AS userId, level, song, artist, TRY_CAST(length AS DECIMAL(18,5)) AS length,
           sessionId, TRY_CAST(itemInSession AS INTEGER) AS itemInSession, location, userAgent, firstName, lastName, gender
    FROM listen_log WHERE page = 'NextSong') WHERE song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL)
SELECT h.song, h.artist, h.length, s.song_id, s.artist_id
FROM heard h JOIN songs s ON h.song = s.title AND h.length = s.duration
JOIN artists a ON s.artist_id = a.artist_id AND h.artist = a.name
