-- Shared prefix: labelled out-of-fold rows, ranked with running sums.
WITH l AS (SELECT DISTINCT customer_ID, target FROM train_labels
           WHERE customer_ID IS NOT NULL AND target IN (0, 1)),
     p AS (SELECT DISTINCT file_name, customer_ID, prediction FROM prediction_files
           WHERE starts_with(file_name, 'oof_')),
     s AS (SELECT p.file_name, p.customer_ID, CAST(l.target AS TINYINT) AS target, p.prediction,
                  CASE WHEN l.target = 0 THEN 20 ELSE 1 END AS weight
           FROM p JOIN l ON p.customer_ID = l.customer_ID),
     r AS (SELECT *,
                  row_number() OVER w AS rank,
                  sum(weight) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_weight,
                  sum(target) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_positives,
                  sum(weight) OVER (PARTITION BY file_name) AS W,
                  sum(target) OVER (PARTITION BY file_name) AS Pos,
                  count(*) OVER (PARTITION BY file_name) AS rows
           FROM s
           WINDOW w AS (PARTITION BY file_name ORDER BY prediction DESC, customer_ID))
