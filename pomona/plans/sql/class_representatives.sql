-- For the five smallest labels, the row with the smallest path.
WITH newest AS (
    SELECT path, label, features, run_id, extracted_at,
           row_number() OVER (PARTITION BY path ORDER BY extracted_at DESC, run_id DESC) AS rn
    FROM image_features
    WHERE extractor = 'deep_v1'
), usable AS (
    SELECT path, label, features, run_id, extracted_at
    FROM newest
    WHERE rn = 1
      AND features IS NOT NULL
      AND len(features) = 1280
      AND len(list_filter(features, lambda x: isnan(x))) = 0
      AND len(list_filter(features, lambda x: x <> 0)) > 0
),
reps AS (SELECT label, min(path) AS path FROM usable GROUP BY label ORDER BY label LIMIT 5)
SELECT r.label, r.path, u.features FROM reps r JOIN usable u USING (path)
