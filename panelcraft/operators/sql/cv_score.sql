, last AS (SELECT model_name, fold, max(iteration) AS last_iteration FROM s GROUP BY model_name, fold),
  pick AS (SELECT l.model_name, l.fold,
                  CASE WHEN l.model_name = 'model_b' THEN b.best_iteration ELSE l.last_iteration END AS iteration
           FROM last l JOIN best b ON l.model_name = b.model_name AND l.fold = b.fold)
SELECT s.model_name, CAST(count(*) AS INTEGER) AS folds, avg(s.value) AS cv_score
FROM s JOIN pick p ON s.model_name = p.model_name AND s.fold = p.fold AND s.iteration = p.iteration
GROUP BY s.model_name
