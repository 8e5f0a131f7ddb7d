SELECT artist_id, name, location, latitude, longitude FROM (
    SELECT artist_id, artist_name AS name, artist_location AS location,
           TRY_CAST(artist_latitude AS DECIMAL(18,5)) AS latitude, TRY_CAST(artist_longitude AS DECIMAL(18,5)) AS longitude,
           row_number() OVER (PARTITION BY artist_id ORDER BY source_file NULLS LAST, song_id NULLS LAST,
                              artist_name NULLS LAST, artist_location NULLS LAST,
                              TRY_CAST(artist_latitude AS DECIMAL(18,5)) NULLS LAST,
                              TRY_CAST(artist_longitude AS DECIMAL(18,5)) NULLS LAST) AS rn
    FROM song_catalog WHERE artist_id IS NOT NULL) WHERE rn = 1
