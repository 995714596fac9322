, g AS (SELECT customer_ID, feature, avg(x) AS mean, min(x) AS min, max(x) AS max,
               CASE WHEN count(x) >= 2 AND bool_and(isfinite(x)) THEN stddev_samp(x) END AS std
        FROM q GROUP BY customer_ID, feature)
SELECT customer_ID, feature,
       CASE WHEN isfinite(mean) THEN mean END AS mean,
       CASE WHEN isfinite(min) THEN min END AS min,
       CASE WHEN isfinite(max) THEN max END AS max,
       CASE WHEN isfinite(std) THEN std END AS std
FROM g
