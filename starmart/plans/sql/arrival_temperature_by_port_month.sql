WITH e AS (WITH c AS (SELECT TRY_CAST(CASE WHEN isnan(cicid) THEN NULL ELSE trunc(cicid) END AS BIGINT) AS cicid, TRY_CAST(CASE WHEN isnan(i94cit) THEN NULL ELSE trunc(i94cit) END AS INTEGER) AS i94cit,
       TRY_CAST(CASE WHEN isnan(i94res) THEN NULL ELSE trunc(i94res) END AS INTEGER) AS i94res, i94port, CASE WHEN NOT isnan(arrdate) AND trunc(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) END AS arrdate,
       TRY_CAST(CASE WHEN isnan(i94mode) THEN NULL ELSE trunc(i94mode) END AS INTEGER) AS i94mode, CASE WHEN NOT isnan(depdate) AND trunc(depdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) END AS depdate, TRY_CAST(CASE WHEN isnan(biryear) THEN NULL ELSE trunc(biryear) END AS INTEGER) AS biryear,
       CAST(TRY_STRPTIME(dtaddto, '%m%d%Y') AS DATE) AS dtaddto, gender, airline, TRY_CAST(CASE WHEN isnan(admnum) THEN NULL ELSE trunc(admnum) END AS BIGINT) AS admnum,
       fltno, visatype
FROM arrivals WHERE i94cit IN (582, 528, 576, 577) AND i94visa = 2),
pt AS (SELECT CAST(row_number() OVER (ORDER BY month_of_year, city) - 1 AS BIGINT) AS city_temp_id,
       month_of_year, city, avg_temperature, avg_temperature_uncertainty, latitude, longitude FROM (
    SELECT strftime(dt, '%m') AS month_of_year, city, avg(avg_temperature) AS avg_temperature,
           avg(avg_temperature_uncertainty) AS avg_temperature_uncertainty,
           min(struct_pack(a := latitude, b := longitude)).a AS latitude,
           min(struct_pack(a := latitude, b := longitude)).b AS longitude
    FROM (SELECT dt, city, avg_temperature, avg_temperature_uncertainty, latitude, longitude FROM (
    SELECT dt, city, CAST(avg(temperature) AS DOUBLE) AS avg_temperature,
           CAST(avg(uncertainty) AS DOUBLE) AS avg_temperature_uncertainty,
           min(struct_pack(a := latitude, b := longitude)) AS pos,
           min(struct_pack(a := latitude, b := longitude)).a AS latitude,
           min(struct_pack(a := latitude, b := longitude)).b AS longitude
    FROM (SELECT DISTINCT CAST(TRY_STRPTIME(dt, '%Y-%m-%d') AS DATE) AS dt,
       TRY_CAST(AverageTemperature AS DECIMAL(9,3)) AS temperature,
       TRY_CAST(AverageTemperatureUncertainty AS DECIMAL(9,3)) AS uncertainty,
       City AS city, Latitude AS latitude, Longitude AS longitude
FROM city_temperatures
WHERE Country = 'United States' AND CAST(TRY_STRPTIME(dt, '%Y-%m-%d') AS DATE) >= DATE '2008-09-01'
  AND TRY_CAST(AverageTemperature AS DOUBLE) IS NOT NULL) GROUP BY dt, city)
WHERE avg_temperature_uncertainty IS NULL OR avg_temperature_uncertainty <= 5) GROUP BY 1, 2)),
ids AS (SELECT upper(trim(city)) AS t_name, month_of_year AS t_month, min(city_temp_id) AS city_temp_id FROM pt GROUP BY 1, 2),
ports AS (SELECT port_code, upper(trim(port_name)) AS port_name FROM port_codes)
SELECT DISTINCT c.cicid, c.arrdate AS arrival_date, c.depdate AS departure_date, c.i94port AS port_code, ports.port_name,
       ids.city_temp_id, c.i94mode AS entry_mode, c.dtaddto AS date_added, c.airline, c.fltno AS flight_number,
       c.admnum AS admission_id
FROM c LEFT JOIN ports ON c.i94port = ports.port_code
LEFT JOIN ids ON ports.port_name = ids.t_name AND strftime(c.arrdate, '%m') = ids.t_month), pt AS (SELECT CAST(row_number() OVER (ORDER BY month_of_year, city) - 1 AS BIGINT) AS city_temp_id,
       month_of_year, city, avg_temperature, avg_temperature_uncertainty, latitude, longitude FROM (
    SELECT strftime(dt, '%m') AS month_of_year, city, avg(avg_temperature) AS avg_temperature,
           avg(avg_temperature_uncertainty) AS avg_temperature_uncertainty,
           min(struct_pack(a := latitude, b := longitude)).a AS latitude,
           min(struct_pack(a := latitude, b := longitude)).b AS longitude
    FROM (SELECT dt, city, avg_temperature, avg_temperature_uncertainty, latitude, longitude FROM (
    SELECT dt, city, CAST(avg(temperature) AS DOUBLE) AS avg_temperature,
           CAST(avg(uncertainty) AS DOUBLE) AS avg_temperature_uncertainty,
           min(struct_pack(a := latitude, b := longitude)) AS pos,
           min(struct_pack(a := latitude, b := longitude)).a AS latitude,
           min(struct_pack(a := latitude, b := longitude)).b AS longitude
    FROM (SELECT DISTINCT CAST(TRY_STRPTIME(dt, '%Y-%m-%d') AS DATE) AS dt,
       TRY_CAST(AverageTemperature AS DECIMAL(9,3)) AS temperature,
       TRY_CAST(AverageTemperatureUncertainty AS DECIMAL(9,3)) AS uncertainty,
       City AS city, Latitude AS latitude, Longitude AS longitude
FROM city_temperatures
WHERE Country = 'United States' AND CAST(TRY_STRPTIME(dt, '%Y-%m-%d') AS DATE) >= DATE '2008-09-01'
  AND TRY_CAST(AverageTemperature AS DOUBLE) IS NOT NULL) GROUP BY dt, city)
WHERE avg_temperature_uncertainty IS NULL OR avg_temperature_uncertainty <= 5) GROUP BY 1, 2))
SELECT e.port_code, pt.month_of_year, count(*) AS arrivals, max(pt.avg_temperature) AS avg_temperature
FROM e JOIN pt ON e.city_temp_id = pt.city_temp_id GROUP BY 1, 2
