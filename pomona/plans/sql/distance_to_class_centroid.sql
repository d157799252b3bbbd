-- Distance of each usable row to its label's mean vector, ranked within the label.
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
elems AS (
    SELECT label, i, avg(v::DOUBLE) AS m
    FROM (SELECT label, unnest(features) AS v, unnest(range(1, 1281)) AS i FROM usable)
    GROUP BY label, i
), centroids AS (
    SELECT label, list(m ORDER BY i) AS centroid FROM elems GROUP BY label
), scored AS (
    SELECT u.path, u.label, count(*) OVER (PARTITION BY u.label) AS class_rows,
           sqrt(list_sum(list_transform(list_zip(u.features, c.centroid),
                lambda x: (x[1]::DOUBLE - x[2]) * (x[1]::DOUBLE - x[2])))) AS distance
    FROM usable u JOIN centroids c USING (label)
)
SELECT path, label, class_rows, distance,
       row_number() OVER (PARTITION BY label ORDER BY distance DESC, path)::INTEGER AS rank
FROM scored
