, c AS (SELECT model_name, fold, iteration, value,
               max(value) OVER (PARTITION BY model_name, fold ORDER BY iteration
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
        FROM s WHERE iteration % 50 = 0)
SELECT model_name, fold, iteration, value AS score FROM c
WHERE value > 0.7931 AND (prev IS NULL OR value > prev)
