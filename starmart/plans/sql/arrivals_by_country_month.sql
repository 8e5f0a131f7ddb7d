WITH lab AS (WITH l AS (SELECT line_no AS n, regexp_replace(line, '/\*.*?\*/', '', 'g') AS body FROM label_lines),
m AS (SELECT n, body,
        max(CASE WHEN regexp_matches(body, '^\s*value\s+\S+') THEN n END) OVER (ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block_start,
        max(CASE WHEN strpos(regexp_replace(body, '(''(?:[^'']|'''')*''|[^\s='';]+)\s*=\s*(''(?:[^'']|'''')*''|[^\s='';]+)', '', 'g'), ';') > 0 THEN n END) OVER (ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_end
      FROM l),
b AS (SELECT n AS start_n, regexp_extract(body, '^\s*value\s+(\S+)', 1) AS fmt FROM l WHERE regexp_matches(body, '^\s*value\s+\S+')),
i AS (SELECT m.*, b.fmt, CASE WHEN m.n = m.block_start THEN regexp_replace(m.body, '^\s*value\s+(\S+)', '') ELSE m.body END AS txt
      FROM m JOIN b ON m.block_start = b.start_n WHERE m.last_end IS NULL OR m.last_end < m.block_start),
p AS (SELECT fmt, unnest(regexp_extract_all(txt, '(''(?:[^'']|'''')*''|[^\s='';]+)\s*=\s*(''(?:[^'']|'''')*''|[^\s='';]+)')) AS pair FROM i),
s AS (SELECT regexp_replace(fmt, '^\$', '') AS format,
             regexp_extract(pair, '(''(?:[^'']|'''')*''|[^\s='';]+)\s*=\s*(''(?:[^'']|'''')*''|[^\s='';]+)', 1) AS c, regexp_extract(pair, '(''(?:[^'']|'''')*''|[^\s='';]+)\s*=\s*(''(?:[^'']|'''')*''|[^\s='';]+)', 2) AS v FROM p),
u AS (SELECT format,
             trim(CASE WHEN length(c) >= 2 AND c LIKE '''%''' THEN replace(c[2:length(c)-1], '''''', '''') ELSE c END) AS code,
             trim(CASE WHEN length(v) >= 2 AND v LIKE '''%''' THEN replace(v[2:length(v)-1], '''''', '''') ELSE v END) AS label
      FROM s)
SELECT format, code, label, trim(split_part(label, ',', 1)) AS name FROM u),
countries AS (SELECT code, min(label) AS country FROM lab WHERE format = 'i94cntyl' GROUP BY code),
a AS (SELECT TRY_CAST(CASE WHEN isnan(i94cit) THEN NULL ELSE trunc(i94cit) END AS INTEGER) AS country_code, TRY_CAST(CASE WHEN isnan(i94mon) THEN NULL ELSE trunc(i94mon) END AS INTEGER) AS month FROM arrivals)
SELECT a.country_code, a.month, countries.country, count(*) AS arrivals
FROM a LEFT JOIN countries ON CAST(a.country_code AS VARCHAR) = countries.code
WHERE a.country_code IS NOT NULL GROUP BY 1, 2, 3
