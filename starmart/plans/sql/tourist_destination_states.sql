WITH labels AS (WITH l AS (SELECT line_no AS n, regexp_replace(line, '/\*.*?\*/', '', 'g') AS body FROM label_lines),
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
states AS (SELECT code, min(label) AS state FROM labels WHERE format = 'i94addrl' GROUP BY code),
ports AS (SELECT DISTINCT code, trim(split_part(label, ',', -1)) AS state FROM labels WHERE format = 'i94prtl' AND contains(label, ',')),
trips AS (
SELECT DISTINCT "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr", "depdate", "i94bir", "i94visa", "count", "dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag", "biryear", "dtaddto", "gender", "insnum", "airline", "admnum", "fltno", "visatype"
FROM arrivals WHERE i94cit IN (582, 528, 576, 577) AND i94visa = 2),
coded AS (
SELECT CAST(i94cit AS INTEGER) AS i94cit, i94port, CASE WHEN i94addr IN (SELECT code FROM states) THEN i94addr ELSE '99' END AS state_code FROM trips),
counted AS (
SELECT i94cit, state_code, count(*) AS trips,
       count(*) FILTER (WHERE state_code <> '99' AND (i94port, state_code) IN (SELECT (code, state) FROM ports)) AS trips_through_state
FROM coded GROUP BY i94cit, state_code)
SELECT i94cit, state_code, (SELECT state FROM states WHERE code = state_code) AS state, trips, trips_through_state,
       trips / sum(trips) OVER (PARTITION BY i94cit) AS share FROM counted
