SELECT count(*) AS rows, count(*) FILTER (WHERE "count" = 1.0) AS equal,
       count(*) = count(*) FILTER (WHERE "count" = 1.0) AS constant FROM arrivals
