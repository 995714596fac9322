-- Arrival position of each distinct statement within its customer.
WITH d AS (SELECT DISTINCT statement_id, customer_ID FROM train_statements
           WHERE customer_ID IS NOT NULL)
SELECT statement_id, customer_ID,
       CAST(row_number() OVER (PARTITION BY customer_ID ORDER BY statement_id) AS INTEGER) AS rn,
       CAST(count(*) OVER (PARTITION BY customer_ID) AS INTEGER) AS n
FROM d
