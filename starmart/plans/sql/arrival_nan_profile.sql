SELECT 'cicid' AS column_name, count(*) FILTER (WHERE isnan("cicid")) AS nans FROM arrivals
UNION ALL
SELECT 'i94yr' AS column_name, count(*) FILTER (WHERE isnan("i94yr")) AS nans FROM arrivals
UNION ALL
SELECT 'i94mon' AS column_name, count(*) FILTER (WHERE isnan("i94mon")) AS nans FROM arrivals
UNION ALL
SELECT 'i94cit' AS column_name, count(*) FILTER (WHERE isnan("i94cit")) AS nans FROM arrivals
UNION ALL
SELECT 'i94res' AS column_name, count(*) FILTER (WHERE isnan("i94res")) AS nans FROM arrivals
UNION ALL
SELECT 'arrdate' AS column_name, count(*) FILTER (WHERE isnan("arrdate")) AS nans FROM arrivals
UNION ALL
SELECT 'i94mode' AS column_name, count(*) FILTER (WHERE isnan("i94mode")) AS nans FROM arrivals
UNION ALL
SELECT 'depdate' AS column_name, count(*) FILTER (WHERE isnan("depdate")) AS nans FROM arrivals
UNION ALL
SELECT 'i94bir' AS column_name, count(*) FILTER (WHERE isnan("i94bir")) AS nans FROM arrivals
UNION ALL
SELECT 'i94visa' AS column_name, count(*) FILTER (WHERE isnan("i94visa")) AS nans FROM arrivals
UNION ALL
SELECT 'count' AS column_name, count(*) FILTER (WHERE isnan("count")) AS nans FROM arrivals
UNION ALL
SELECT 'biryear' AS column_name, count(*) FILTER (WHERE isnan("biryear")) AS nans FROM arrivals
UNION ALL
SELECT 'admnum' AS column_name, count(*) FILTER (WHERE isnan("admnum")) AS nans FROM arrivals
UNION ALL
SELECT 'validres' AS column_name, count(*) FILTER (WHERE isnan("validres")) AS nans FROM arrivals
UNION ALL
SELECT 'delete_days' AS column_name, count(*) FILTER (WHERE isnan("delete_days")) AS nans FROM arrivals
UNION ALL
SELECT 'delete_mexl' AS column_name, count(*) FILTER (WHERE isnan("delete_mexl")) AS nans FROM arrivals
UNION ALL
SELECT 'delete_dup' AS column_name, count(*) FILTER (WHERE isnan("delete_dup")) AS nans FROM arrivals
UNION ALL
SELECT 'delete_visa' AS column_name, count(*) FILTER (WHERE isnan("delete_visa")) AS nans FROM arrivals
UNION ALL
SELECT 'delete_recdup' AS column_name, count(*) FILTER (WHERE isnan("delete_recdup")) AS nans FROM arrivals
