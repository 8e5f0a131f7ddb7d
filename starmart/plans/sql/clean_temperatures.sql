SELECT dt, city, avg_temperature, avg_temperature_uncertainty, latitude, longitude FROM (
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
WHERE avg_temperature_uncertainty IS NULL OR avg_temperature_uncertainty <= 5
