WITH u AS (SELECT DISTINCT song, coalesce(firstName, '') || ' ' || coalesce(lastName, '') AS "user"
    FROM session_events WHERE artist IS NOT NULL AND artist <> ''),
t AS (SELECT song FROM u GROUP BY song ORDER BY count(*) DESC, song LIMIT 1)
SELECT DISTINCT "user" FROM u WHERE song = (SELECT song FROM t) ORDER BY "user"
