-- Accuracy and support-weighted precision, recall and F1 per model and for the vote.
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
),
scored AS (
    SELECT model, label_index, prediction FROM cur
    UNION ALL
    SELECT 'vote', label_index,
           CASE WHEN rf_pred = lr_pred OR rf_pred = dt_pred THEN rf_pred
                WHEN lr_pred = dt_pred THEN lr_pred ELSE rf_pred END
    FROM joined
), classes AS (
    SELECT model, label_index AS cls FROM scored UNION SELECT model, prediction FROM scored
), per AS (
    SELECT c.model, c.cls,
           (SELECT count(*) FROM scored s WHERE s.model = c.model AND s.label_index = c.cls) AS support,
           (SELECT count(*) FROM scored s WHERE s.model = c.model AND s.prediction = c.cls) AS predicted,
           (SELECT count(*) FROM scored s WHERE s.model = c.model AND s.prediction = c.cls AND s.label_index = c.cls) AS correct
    FROM classes c
), prf AS (
    SELECT model, support,
           CASE WHEN predicted > 0 THEN correct / predicted ELSE 0 END AS p,
           CASE WHEN support > 0 THEN correct / support ELSE 0 END AS r
    FROM per
), f AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1 FROM prf)
SELECT t.model, t.rows, t.correct / t.rows::DOUBLE AS accuracy,
       w.wp / t.rows AS weighted_precision, w.wr / t.rows AS weighted_recall, w.wf / t.rows AS weighted_f1
FROM (SELECT model, count(*) AS rows, count(*) FILTER (WHERE label_index = prediction) AS correct
      FROM scored GROUP BY model) t
JOIN (SELECT model, sum(support * p) AS wp, sum(support * r) AS wr, sum(support * f1) AS wf
      FROM f GROUP BY model) w USING (model)
