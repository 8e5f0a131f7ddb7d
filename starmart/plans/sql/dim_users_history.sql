WITH p AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts NULLS LAST, sessionId NULLS LAST, itemInSession NULLS LAST, firstName NULLS LAST,
                                        lastName NULLS LAST, gender NULLS LAST, level NULLS LAST) AS n
    FROM (SELECT ts, CASE WHEN regexp_full_match(userId, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(userId) AS INTEGER) END AS userId, level, song, artist, TRY_CAST(length AS DECIMAL(18,5)) AS length,
           sessionId, TRY_CAST(itemInSession AS INTEGER) AS itemInSession, location, userAgent, firstName, lastName, gender
    FROM listen_log WHERE page = 'NextSong') WHERE ts IS NOT NULL AND userId IS NOT NULL),
c AS (SELECT p.*, (q.n IS NULL OR p.firstName IS DISTINCT FROM q.firstName OR p.lastName IS DISTINCT FROM q.lastName
                   OR p.gender IS DISTINCT FROM q.gender OR p.level IS DISTINCT FROM q.level) AS changes
      FROM p LEFT JOIN p q ON p.userId = q.userId AND p.n = q.n + 1),
v AS (SELECT *, count_if(changes) OVER (PARTITION BY userId ORDER BY n) AS version FROM c),
g AS (SELECT userId, version, arg_min(struct_pack(f := firstName, l := lastName, g := gender, v := level), n) AS s, min(ts) AS valid_from, count(*) AS plays
      FROM v GROUP BY userId, version)
SELECT userId AS user_id, CAST(version AS INTEGER) AS version, s.f AS first_name, s.l AS last_name, s.g AS gender, s.v AS level, valid_from,
       lead(valid_from) OVER (PARTITION BY userId ORDER BY version) AS valid_to, plays
FROM g
