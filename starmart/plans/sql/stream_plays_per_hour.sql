SELECT CAST(date_trunc('hour', epoch_ms(ts)) AS TIMESTAMP) AS window_start, count(*) AS plays,
       count(DISTINCT NULLIF(userId, '')) AS listeners
FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1
