SELECT song_id, title, artist_id, year, duration FROM (
    SELECT song_id, title, artist_id, TRY_CAST(year AS INTEGER) AS year,
           TRY_CAST(duration AS DECIMAL(18,5)) AS duration,
           row_number() OVER (PARTITION BY song_id ORDER BY source_file NULLS LAST, TRY_CAST(year AS INTEGER) NULLS LAST,
                              title NULLS LAST, artist_id NULLS LAST, TRY_CAST(duration AS DECIMAL(18,5)) NULLS LAST) AS rn
    FROM song_catalog WHERE song_id IS NOT NULL) WHERE rn = 1
