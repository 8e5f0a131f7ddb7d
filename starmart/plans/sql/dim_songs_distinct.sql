SELECT DISTINCT song_id, title, artist_id, TRY_CAST(year AS INTEGER) AS year,
       TRY_CAST(duration AS DECIMAL(18,5)) AS duration FROM song_catalog WHERE song_id IS NOT NULL
