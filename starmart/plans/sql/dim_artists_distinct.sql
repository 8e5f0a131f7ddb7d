SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       TRY_CAST(artist_latitude AS DECIMAL(18,5)) AS latitude, TRY_CAST(artist_longitude AS DECIMAL(18,5)) AS longitude
FROM song_catalog WHERE artist_id IS NOT NULL
