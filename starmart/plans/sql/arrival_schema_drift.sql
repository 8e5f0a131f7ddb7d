SELECT source_file, count(*) AS rows,
       concat_ws(',', CASE WHEN count(validres) > 0 THEN 'validres' END,
                      CASE WHEN count(delete_days) > 0 THEN 'delete_days' END,
                      CASE WHEN count(delete_mexl) > 0 THEN 'delete_mexl' END,
                      CASE WHEN count(delete_dup) > 0 THEN 'delete_dup' END,
                      CASE WHEN count(delete_visa) > 0 THEN 'delete_visa' END,
                      CASE WHEN count(delete_recdup) > 0 THEN 'delete_recdup' END) AS extra_columns
FROM arrivals GROUP BY source_file
