-- Similarity pairs with the current bytes of the probe and the neighbour.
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
probes AS (
    SELECT u.path, u.label, u.features
    FROM (SELECT label, min(path) AS path FROM usable GROUP BY label ORDER BY label LIMIT 5) r
    JOIN usable u USING (path)
), scored AS (
    SELECT p.path AS probe_path, r.path AS neighbour_path,
           sqrt(list_sum(list_transform(list_zip(p.features, r.features),
                lambda x: (x[1]::DOUBLE - x[2]::DOUBLE) * (x[1]::DOUBLE - x[2]::DOUBLE)))) AS distance
    FROM probes p JOIN usable r ON r.label <> p.label
), pairs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY probe_path ORDER BY distance, neighbour_path)::INTEGER AS rank
        FROM scored)
    WHERE rank <= 3
), files AS (
    SELECT path, content FROM (
        SELECT path, content, row_number() OVER (PARTITION BY path ORDER BY modificationTime DESC) AS rn
        FROM image_files)
    WHERE rn = 1
)
SELECT p.probe_path, p.rank, p.neighbour_path, a.content AS probe_content, b.content AS neighbour_content
FROM pairs p LEFT JOIN files a ON a.path = p.probe_path LEFT JOIN files b ON b.path = p.neighbour_path
