-- Seeded 80/20 split of the usable rows by md5 of the path.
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
)
SELECT path, label, u, CASE WHEN u >= 0.8 THEN 'test' ELSE 'train' END AS split
FROM (SELECT path, label, ('0x' || substr(md5('42:' || path), 1, 8))::UBIGINT / 4294967296.0 AS u FROM usable)
