-- Distinct deep_v1 rows with their failure reason; failed vectors become NULL.
WITH rows AS (
    SELECT DISTINCT path, run_id, extracted_at, features FROM image_features WHERE extractor = 'deep_v1'
), marked AS (
    SELECT *, CASE WHEN features IS NULL THEN 'null'
                   WHEN len(features) <> 1280 THEN 'length'
                   WHEN len(list_filter(features, lambda x: isnan(x))) > 0 THEN 'nan'
                   WHEN len(features) > 0 AND len(list_filter(features, lambda x: x <> 0)) = 0 THEN 'zeros'
              END AS error
    FROM rows
)
SELECT path, run_id, extracted_at, CASE WHEN error IS NULL THEN features END AS features, error FROM marked
