-- Template customers with each test prediction file matched by key.
WITH p AS (SELECT DISTINCT file_name, customer_ID, prediction FROM prediction_files),
     w AS (SELECT customer_ID,
                  max(CASE WHEN file_name = 'test_a' THEN prediction END) AS test_a,
                  max(CASE WHEN file_name = 'test_b' THEN prediction END) AS test_b,
                  max(CASE WHEN file_name = 'public_a' THEN prediction END) AS public_a,
                  max(CASE WHEN file_name = 'public_b' THEN prediction END) AS public_b
           FROM p GROUP BY customer_ID)
SELECT t.customer_ID, w.test_a, w.test_b, w.public_a, w.public_b
FROM (SELECT DISTINCT customer_ID FROM sample_submission) t
LEFT JOIN w ON t.customer_ID = w.customer_ID
