SELECT customer_ID, CAST(nullif(count(*) FILTER (WHERE isodow(dt) = 7), 0) AS BIGINT) AS S_2_Sun_Count
FROM v GROUP BY customer_ID
