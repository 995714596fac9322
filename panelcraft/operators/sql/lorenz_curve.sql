SELECT file_name, customer_ID, CAST(rank AS BIGINT) AS rank, target, CAST(weight AS INTEGER) AS weight,
       CAST(cum_weight AS BIGINT) AS cum_weight, CAST(cum_positives AS BIGINT) AS cum_positives,
       cum_weight / W AS weight_share,
       CASE WHEN Pos > 0 THEN cum_positives / Pos END AS positive_share
FROM r
