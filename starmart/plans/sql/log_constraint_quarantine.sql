WITH t AS (
    SELECT ts, sessionId, TRY_CAST(itemInSession AS INTEGER) AS itemInSession, CASE WHEN regexp_full_match(userId, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(userId) AS INTEGER) END AS userId, userId AS user_text
    FROM listen_log WHERE page = 'NextSong')
SELECT *, concat_ws(',', CASE WHEN ts IS NULL THEN 'null_ts' END, CASE WHEN userId IS NULL THEN 'null_user' END,
                    CASE WHEN sessionId IS NULL THEN 'null_session' END) AS reasons
FROM t WHERE ts IS NULL OR userId IS NULL OR sessionId IS NULL
