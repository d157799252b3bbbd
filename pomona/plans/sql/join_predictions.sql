-- Current rf, lr and dt predictions side by side for paths scored by all three.
WITH cur AS (
    SELECT path, model, label_index, prediction FROM (
        SELECT *, row_number() OVER (PARTITION BY path, model ORDER BY scored_at DESC) AS rn
        FROM model_predictions)
    WHERE rn = 1
), joined AS (
    SELECT r.path, r.label_index, r.prediction AS rf_pred, l.prediction AS lr_pred, d.prediction AS dt_pred
    FROM cur r JOIN cur l ON l.path = r.path AND l.model = 'lr'
               JOIN cur d ON d.path = r.path AND d.model = 'dt'
    WHERE r.model = 'rf'
)
SELECT path, label_index, rf_pred, lr_pred, dt_pred FROM joined
