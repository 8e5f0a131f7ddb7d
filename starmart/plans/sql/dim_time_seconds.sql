SELECT t AS start_time, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day, CAST(weekofyear(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year, CAST(dayofweek(t) AS INTEGER) AS weekday
FROM (SELECT DISTINCT epoch_ms(ts - ((ts % 1000) + 1000) % 1000) AS t FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL)
