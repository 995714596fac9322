-- Valid statement date, weekday (Monday 0) and ISO week of each statement.
WITH d AS (SELECT DISTINCT statement_id, customer_ID, S_2 FROM train_statements
           WHERE customer_ID IS NOT NULL),
     t AS (SELECT *, regexp_replace(S_2, '^\s+|\s+$', '', 'g') AS s FROM d),
     v AS (SELECT statement_id, customer_ID,
                  CASE WHEN length(s) >= 10
                        AND regexp_full_match(substr(s, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN CAST(try_strptime(substr(s, 1, 10), '%Y-%m-%d') AS DATE) END AS statement_date
           FROM t)
SELECT statement_id, customer_ID, statement_date,
       CAST(isodow(statement_date) - 1 AS INTEGER) AS weekday,
       CAST(weekofyear(statement_date) AS INTEGER) AS iso_week
FROM v
