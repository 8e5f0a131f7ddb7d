SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM session_events WHERE artist IS NOT NULL AND artist <> ''
