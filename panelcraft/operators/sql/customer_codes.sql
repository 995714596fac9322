-- Dense 0-based rank of each customer's first statement id.
SELECT customer_ID, CAST(dense_rank() OVER (ORDER BY first_id) - 1 AS BIGINT) AS cid
FROM (SELECT customer_ID, min(statement_id) AS first_id FROM train_statements
      WHERE customer_ID IS NOT NULL GROUP BY customer_ID)
