SELECT title, artist_name, duration, count(DISTINCT song_id) AS song_ids, count(*) AS records
FROM song_catalog WHERE song_id IS NOT NULL GROUP BY title, artist_name, duration HAVING count(DISTINCT song_id) > 1
