SELECT DISTINCT song, coalesce(firstName, '') || ' ' || coalesce(lastName, '') AS "user"
    FROM session_events WHERE artist IS NOT NULL AND artist <> ''
