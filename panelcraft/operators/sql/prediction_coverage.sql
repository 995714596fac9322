-- Per prediction file: row, customer, repeat, missing, unexpected and bad-value counts.
WITH f AS (SELECT file_name, customer_ID, count(*) AS n,
                  max(CASE WHEN isnan(prediction) OR prediction < 0 OR prediction > 1 THEN 1 ELSE 0 END) AS bad,
                  CASE WHEN starts_with(file_name, 'oof_') THEN 'train' ELSE 'test' END AS kind
           FROM prediction_files GROUP BY file_name, customer_ID),
     e AS (SELECT DISTINCT customer_ID, 'train' AS kind FROM train_statements WHERE customer_ID IS NOT NULL
           UNION ALL
           SELECT DISTINCT customer_ID, 'test' AS kind FROM sample_submission),
     sizes AS (SELECT kind, count(*) AS expected FROM e GROUP BY kind),
     m AS (SELECT f.file_name, f.kind, sum(f.n) AS rows, count(*) AS customers,
                  count(e.customer_ID) AS found, sum(f.bad) AS out_of_range
           FROM f LEFT JOIN e ON f.customer_ID = e.customer_ID AND f.kind = e.kind
           GROUP BY f.file_name, f.kind)
SELECT m.file_name, CAST(m.rows AS BIGINT) AS rows, CAST(m.customers AS BIGINT) AS customers,
       CAST(m.rows - m.customers AS BIGINT) AS repeats,
       CAST(coalesce(s.expected, 0) - m.found AS BIGINT) AS missing,
       CAST(m.customers - m.found AS BIGINT) AS unexpected,
       CAST(m.out_of_range AS BIGINT) AS out_of_range
FROM m LEFT JOIN sizes s ON m.kind = s.kind
