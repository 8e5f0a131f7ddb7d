SELECT count(*) AS rows, count(*) AS distinct_ids, 0::BIGINT AS null_ids
FROM (SELECT ts, CASE WHEN regexp_full_match(userId, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(userId) AS INTEGER) END AS userId, song, artist, length FROM listen_log WHERE page = 'NextSong') p
LEFT JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
WHERE p.ts IS NOT NULL AND p.userId IS NOT NULL
