-- The ten rows nearest to the row with the smallest path.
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
q AS (SELECT path, features FROM usable ORDER BY path LIMIT 1),
scored AS (
    SELECT u.path, u.label,
           sqrt(list_sum(list_transform(list_zip(q.features, u.features),
                lambda x: (x[1]::DOUBLE - x[2]::DOUBLE) * (x[1]::DOUBLE - x[2]::DOUBLE)))) AS distance
    FROM usable u, q WHERE u.path <> q.path
)
SELECT row_number() OVER (ORDER BY distance, path)::INTEGER AS rank, path, label, distance
FROM scored ORDER BY distance, path LIMIT 10
