-- Statements dated before the latest valid date of the customer's earlier statements.
WITH d AS (SELECT DISTINCT statement_id, customer_ID, S_2 FROM train_statements
           WHERE customer_ID IS NOT NULL),
     t AS (SELECT *, regexp_replace(S_2, '^\s+|\s+$', '', 'g') AS s FROM d),
     v AS (SELECT statement_id, customer_ID,
                  CASE WHEN length(s) >= 10
                        AND regexp_full_match(substr(s, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN CAST(try_strptime(substr(s, 1, 10), '%Y-%m-%d') AS DATE) END AS statement_date
           FROM t),
     p AS (SELECT *, max(statement_date) OVER (PARTITION BY customer_ID ORDER BY statement_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_date
           FROM v)
SELECT statement_id, customer_ID, statement_date, prior_max_date
FROM p WHERE statement_date < prior_max_date
