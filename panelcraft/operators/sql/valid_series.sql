-- Shared prefix: the deduplicated validation rank-score series.
WITH s AS (SELECT DISTINCT model_name, fold, iteration, value FROM eval_history
           WHERE dataset = 'valid' AND metric = 'rank_score'),
     w AS (SELECT *, max(value) OVER (PARTITION BY model_name, fold ORDER BY iteration
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
           FROM s),
     b AS (SELECT *,
                  max(CASE WHEN prev_best IS NULL OR value > prev_best THEN iteration END)
                      OVER (PARTITION BY model_name, fold ORDER BY iteration
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_iter,
                  max(value) OVER (PARTITION BY model_name, fold ORDER BY iteration
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_score
           FROM w),
     stop AS (SELECT model_name, fold,
                     coalesce(min(CASE WHEN iteration - best_iter >= 600 THEN iteration END),
                              max(iteration)) AS stop_iteration
              FROM b GROUP BY model_name, fold),
     best AS (SELECT b.model_name, b.fold, CAST(b.best_iter AS INTEGER) AS best_iteration,
                     b.best_score, CAST(stop.stop_iteration AS INTEGER) AS stop_iteration,
                     CAST(b.best_iter + 1 AS INTEGER) AS trees
              FROM b JOIN stop ON b.model_name = stop.model_name AND b.fold = stop.fold
                              AND b.iteration = stop.stop_iteration)
