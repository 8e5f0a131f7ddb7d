WITH h AS (SELECT DISTINCT sessionId, artist, song FROM listen_log
           WHERE page = 'NextSong' AND sessionId IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL),
c AS (SELECT a.artist, a.song, b.artist AS other_artist, b.song AS other_song, count(*) AS sessions
      FROM h a JOIN h b ON a.sessionId = b.sessionId AND (a.artist <> b.artist OR a.song <> b.song)
      GROUP BY a.artist, a.song, b.artist, b.song),
r AS (SELECT *, row_number() OVER (PARTITION BY artist, song ORDER BY sessions DESC, other_artist, other_song) AS rank FROM c)
SELECT artist, song, CAST(rank AS INTEGER) AS rank, other_artist, other_song, sessions FROM r WHERE rank <= 10
