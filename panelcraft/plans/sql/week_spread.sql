SELECT customer_ID, stddev_samp(weekofyear(dt)) AS S_2_wk_std
FROM v GROUP BY customer_ID
