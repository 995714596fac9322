-- Customers in exactly one of: statements (non-null key), clean labels.
WITH s AS (SELECT DISTINCT customer_ID FROM train_statements WHERE customer_ID IS NOT NULL),
     l AS (SELECT DISTINCT customer_ID FROM train_labels
           WHERE customer_ID IS NOT NULL AND target IN (0, 1))
SELECT coalesce(s.customer_ID, l.customer_ID) AS customer_ID,
       s.customer_ID IS NOT NULL AS has_statements,
       l.customer_ID IS NOT NULL AS has_label
FROM s FULL OUTER JOIN l ON s.customer_ID = l.customer_ID
WHERE s.customer_ID IS NULL OR l.customer_ID IS NULL
