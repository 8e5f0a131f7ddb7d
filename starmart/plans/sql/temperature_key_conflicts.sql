SELECT dt, city, count(*) AS rows FROM (SELECT DISTINCT CAST(TRY_STRPTIME(dt, '%Y-%m-%d') AS DATE) AS dt,
       TRY_CAST(AverageTemperature AS DECIMAL(9,3)) AS temperature,
       TRY_CAST(AverageTemperatureUncertainty AS DECIMAL(9,3)) AS uncertainty,
       City AS city, Latitude AS latitude, Longitude AS longitude
FROM city_temperatures
WHERE Country = 'United States' AND CAST(TRY_STRPTIME(dt, '%Y-%m-%d') AS DATE) >= DATE '2008-09-01'
  AND TRY_CAST(AverageTemperature AS DOUBLE) IS NOT NULL) GROUP BY dt, city HAVING count(*) > 1
