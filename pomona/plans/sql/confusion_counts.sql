-- Rows per (model, true class, predicted class) among current predictions.
WITH cur AS (
    SELECT path, model, label_index, prediction FROM (
        SELECT *, row_number() OVER (PARTITION BY path, model ORDER BY scored_at DESC) AS rn
        FROM model_predictions)
    WHERE rn = 1
)
SELECT model, label_index, prediction, count(*) AS rows FROM cur GROUP BY ALL
