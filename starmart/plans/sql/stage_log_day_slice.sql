SELECT artist, auth, firstName, gender, TRY_CAST(itemInSession AS INTEGER) AS itemInSession, lastName,
       TRY_CAST(length AS DECIMAL(18,5)) AS length, level, location, method, page,
       TRY_CAST(registration AS DECIMAL(18,0)) AS registration, sessionId, song,
       TRY_CAST(status AS SMALLINT) AS status, ts, userAgent,
       CASE WHEN regexp_full_match(userId, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(userId) AS INTEGER) END AS userId, DATE '2025-11-15' AS run_date
FROM listen_log WHERE source_file = 'log_data/2025/11/2025-11-15-events.json'
