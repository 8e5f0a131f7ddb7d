SELECT upper(trim(port_name)) AS name, count(DISTINCT port_code) AS codes, min(port_code) AS first_code
FROM port_codes GROUP BY 1 HAVING count(DISTINCT port_code) > 1
