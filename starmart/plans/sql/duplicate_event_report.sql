SELECT source_file, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated
FROM (SELECT *, count(*) AS n FROM listen_log GROUP BY ALL) GROUP BY source_file
