SELECT song_id, TRY_CAST(num_songs AS INTEGER) AS num_songs, artist_id,
       TRY_CAST(artist_latitude AS DECIMAL(18,5)) AS artist_latitude,
       TRY_CAST(artist_longitude AS DECIMAL(18,5)) AS artist_longitude,
       artist_location, artist_name, title, TRY_CAST(duration AS DECIMAL(18,5)) AS duration,
       TRY_CAST(year AS INTEGER) AS year
FROM song_catalog
