-- Training rows cut to the smallest class size, keeping the smallest md5('rebalance:' || path).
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
train AS (
    SELECT path, label FROM usable
    WHERE ('0x' || substr(md5('42:' || path), 1, 8))::UBIGINT / 4294967296.0 < 0.8
), ranked AS (
    SELECT path, label,
           row_number() OVER (PARTITION BY label ORDER BY md5('rebalance:' || path), path) AS pos
    FROM train
)
SELECT path, label FROM ranked
WHERE pos <= (SELECT min(c) FROM (SELECT count(*) AS c FROM train GROUP BY label))
