-- Rows per label with the smallest and largest class and min / rows.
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
counts AS (SELECT label, count(*) AS rows FROM usable GROUP BY label)
SELECT label, rows, (SELECT min(rows) FROM counts) AS min_rows, (SELECT max(rows) FROM counts) AS max_rows,
       (SELECT min(rows) FROM counts) / rows::DOUBLE AS ratio
FROM counts
