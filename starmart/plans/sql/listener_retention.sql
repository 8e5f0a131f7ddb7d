WITH w AS (SELECT DISTINCT userId, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week
    FROM (SELECT ts, CASE WHEN regexp_full_match(userId, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(userId) AS INTEGER) END AS userId, level, song, artist, TRY_CAST(length AS DECIMAL(18,5)) AS length,
           sessionId, TRY_CAST(itemInSession AS INTEGER) AS itemInSession, location, userAgent, firstName, lastName, gender
    FROM listen_log WHERE page = 'NextSong') WHERE ts IS NOT NULL AND userId IS NOT NULL),
f AS (SELECT userId, min(week) AS cohort_week FROM w GROUP BY userId),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY cohort_week)
SELECT s.cohort_week, CAST((w.week - s.cohort_week) // 7 AS INTEGER) AS weeks_later, s.cohort_size, count(*) AS listeners,
       count(*) / s.cohort_size AS share
FROM w JOIN f USING (userId) JOIN s ON f.cohort_week = s.cohort_week
GROUP BY s.cohort_week, weeks_later, s.cohort_size
