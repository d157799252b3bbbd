-- Precision, recall and F1 of every true or predicted class of every model.
WITH cur AS (
    SELECT path, model, label_index, prediction FROM (
        SELECT *, row_number() OVER (PARTITION BY path, model ORDER BY scored_at DESC) AS rn
        FROM model_predictions)
    WHERE rn = 1
),
classes AS (SELECT model, label_index AS cls FROM cur UNION SELECT model, prediction FROM cur),
per AS (
    SELECT c.model, c.cls,
           (SELECT count(*) FROM cur s WHERE s.model = c.model AND s.label_index = c.cls) AS support,
           (SELECT count(*) FROM cur s WHERE s.model = c.model AND s.prediction = c.cls) AS predicted,
           (SELECT count(*) FROM cur s WHERE s.model = c.model AND s.prediction = c.cls AND s.label_index = c.cls) AS correct
    FROM classes c
), prf AS (
    SELECT *, CASE WHEN predicted > 0 THEN correct / predicted ELSE 0 END AS precision,
              CASE WHEN support > 0 THEN correct / support ELSE 0 END AS recall
    FROM per
)
SELECT model, cls::INTEGER AS label_index, ci.label, support, predicted, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM prf LEFT JOIN class_index ci ON ci.label_index = cls::INTEGER
