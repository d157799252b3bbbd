-- Current predictions with true and predicted class names.
WITH cur AS (
    SELECT path, model, label_index, prediction FROM (
        SELECT *, row_number() OVER (PARTITION BY path, model ORDER BY scored_at DESC) AS rn
        FROM model_predictions)
    WHERE rn = 1
)
SELECT c.path, c.model, t.label AS true_label, p.label AS predicted_label, c.label_index = c.prediction AS correct
FROM cur c LEFT JOIN class_index t ON t.label_index = c.label_index
           LEFT JOIN class_index p ON p.label_index = c.prediction
