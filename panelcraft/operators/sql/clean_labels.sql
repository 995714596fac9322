-- One 0/1 label per customer; other targets dropped, copies collapsed.
SELECT DISTINCT customer_ID, CAST(target AS TINYINT) AS target
FROM train_labels
WHERE customer_ID IS NOT NULL AND target IN (0, 1)
