SELECT 'cicid' AS column_name, count(*) FILTER (WHERE "cicid" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'i94yr' AS column_name, count(*) FILTER (WHERE "i94yr" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'i94mon' AS column_name, count(*) FILTER (WHERE "i94mon" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'i94cit' AS column_name, count(*) FILTER (WHERE "i94cit" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'i94res' AS column_name, count(*) FILTER (WHERE "i94res" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'i94port' AS column_name, count(*) FILTER (WHERE "i94port" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'arrdate' AS column_name, count(*) FILTER (WHERE "arrdate" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'i94mode' AS column_name, count(*) FILTER (WHERE "i94mode" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'i94addr' AS column_name, count(*) FILTER (WHERE "i94addr" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'depdate' AS column_name, count(*) FILTER (WHERE "depdate" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'i94bir' AS column_name, count(*) FILTER (WHERE "i94bir" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'i94visa' AS column_name, count(*) FILTER (WHERE "i94visa" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'count' AS column_name, count(*) FILTER (WHERE "count" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'dtadfile' AS column_name, count(*) FILTER (WHERE "dtadfile" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'visapost' AS column_name, count(*) FILTER (WHERE "visapost" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'occup' AS column_name, count(*) FILTER (WHERE "occup" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'entdepa' AS column_name, count(*) FILTER (WHERE "entdepa" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'entdepd' AS column_name, count(*) FILTER (WHERE "entdepd" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'entdepu' AS column_name, count(*) FILTER (WHERE "entdepu" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'matflag' AS column_name, count(*) FILTER (WHERE "matflag" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'biryear' AS column_name, count(*) FILTER (WHERE "biryear" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'dtaddto' AS column_name, count(*) FILTER (WHERE "dtaddto" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'gender' AS column_name, count(*) FILTER (WHERE "gender" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'insnum' AS column_name, count(*) FILTER (WHERE "insnum" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'airline' AS column_name, count(*) FILTER (WHERE "airline" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'admnum' AS column_name, count(*) FILTER (WHERE "admnum" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'fltno' AS column_name, count(*) FILTER (WHERE "fltno" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'visatype' AS column_name, count(*) FILTER (WHERE "visatype" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'validres' AS column_name, count(*) FILTER (WHERE "validres" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'delete_days' AS column_name, count(*) FILTER (WHERE "delete_days" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'delete_mexl' AS column_name, count(*) FILTER (WHERE "delete_mexl" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'delete_dup' AS column_name, count(*) FILTER (WHERE "delete_dup" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'delete_visa' AS column_name, count(*) FILTER (WHERE "delete_visa" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'delete_recdup' AS column_name, count(*) FILTER (WHERE "delete_recdup" IS NULL) AS nulls, count(*) AS rows FROM arrivals
UNION ALL
SELECT 'source_file' AS column_name, count(*) FILTER (WHERE "source_file" IS NULL) AS nulls, count(*) AS rows FROM arrivals
