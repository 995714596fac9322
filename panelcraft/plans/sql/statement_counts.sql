SELECT customer_ID, CAST(count(*) AS BIGINT) AS statements, CAST(count(dt) AS BIGINT) AS S_2_Count
FROM v GROUP BY customer_ID
