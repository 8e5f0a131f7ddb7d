SELECT min(arrdate) AS first_arrival, max(arrdate) AS last_arrival, min(depdate) AS first_departure,
       max(depdate) AS last_departure FROM (SELECT TRY_CAST(CASE WHEN isnan(cicid) THEN NULL ELSE trunc(cicid) END AS BIGINT) AS cicid, TRY_CAST(CASE WHEN isnan(i94cit) THEN NULL ELSE trunc(i94cit) END AS INTEGER) AS i94cit,
       TRY_CAST(CASE WHEN isnan(i94res) THEN NULL ELSE trunc(i94res) END AS INTEGER) AS i94res, i94port, CASE WHEN NOT isnan(arrdate) AND trunc(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) END AS arrdate,
       TRY_CAST(CASE WHEN isnan(i94mode) THEN NULL ELSE trunc(i94mode) END AS INTEGER) AS i94mode, CASE WHEN NOT isnan(depdate) AND trunc(depdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) END AS depdate, TRY_CAST(CASE WHEN isnan(biryear) THEN NULL ELSE trunc(biryear) END AS INTEGER) AS biryear,
       CAST(TRY_STRPTIME(dtaddto, '%m%d%Y') AS DATE) AS dtaddto, gender, airline, TRY_CAST(CASE WHEN isnan(admnum) THEN NULL ELSE trunc(admnum) END AS BIGINT) AS admnum,
       fltno, visatype
FROM arrivals WHERE i94cit IN (582, 528, 576, 577) AND i94visa = 2)
