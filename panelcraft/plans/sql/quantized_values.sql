-- Shared prefix: distinct keyed statements, numeric columns in long form,
-- quantized: hundredths (ties to even) in single precision, then the
-- half-precision grid (ties to even), overflowing to infinity from 65,520.
WITH d AS (SELECT DISTINCT * FROM train_statements WHERE customer_ID IS NOT NULL),
     u AS (SELECT statement_id, customer_ID, feature, raw
           FROM d UNPIVOT INCLUDE NULLS (raw FOR feature IN (
               COLUMNS(* EXCLUDE (statement_id, customer_ID, S_2, B_30, B_38, D_114, D_116,
                                  D_117, D_120, D_126, D_63, D_64, D_66, D_68, D_103, D_139))))),
     h0 AS (SELECT *, CAST(round_even(CAST(CAST(raw AS FLOAT) * CAST(100 AS FLOAT) AS DOUBLE), 0)
                           AS FLOAT) AS hundredths
            FROM u),
     h AS (SELECT *, CAST(CAST(CAST(hundredths AS DOUBLE) / 100.0 AS FLOAT) AS DOUBLE) AS r FROM h0),
     q AS (SELECT statement_id, customer_ID, feature,
                  CASE WHEN raw IS NULL OR isnan(raw) THEN NULL
                       WHEN abs(r) >= 65520 THEN sign(r) * CAST('inf' AS DOUBLE)
                       WHEN r = 0 THEN r
                       ELSE round_even(r / pow(2, greatest(floor(log2(abs(r))), -14) - 10), 0)
                            * pow(2, greatest(floor(log2(abs(r))), -14) - 10) END AS x
           FROM h)
