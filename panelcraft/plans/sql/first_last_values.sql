, g AS (SELECT customer_ID, feature, arg_min(x, statement_id) FILTER (WHERE x IS NOT NULL) AS first,
               arg_max(x, statement_id) FILTER (WHERE x IS NOT NULL) AS last
        FROM q GROUP BY customer_ID, feature)
SELECT customer_ID, feature,
       CASE WHEN isfinite(first) THEN first END AS first,
       CASE WHEN isfinite(last) THEN last END AS last
FROM g
