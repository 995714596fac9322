SELECT file_name, CAST(count(*) AS BIGINT) AS rows,
       avg(-(target * ln(least(greatest(prediction, 1e-15), 1 - 1e-15))
             + (1 - target) * ln(1 - least(greatest(prediction, 1e-15), 1 - 1e-15)))) AS log_loss
FROM r GROUP BY file_name
