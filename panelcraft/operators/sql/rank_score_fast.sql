, g AS (SELECT file_name, any_value(rows) AS rows, any_value(Pos) AS Pos, any_value(W) AS W,
               sum(CASE WHEN cum_weight / W <= 0.04 THEN target ELSE 0 END) AS top,
               sum(weight * (cum_positives / Pos - cum_weight / W)) AS g
        FROM r GROUP BY file_name)
SELECT file_name,
       CASE WHEN Pos > 0 AND rows - Pos > 0
            THEN (g / (10.0 * (rows - Pos) * (W - 19.0) / W) + top / Pos) / 2 END AS score
FROM g
