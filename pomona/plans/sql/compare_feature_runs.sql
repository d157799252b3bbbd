-- What the later of two featurisation runs changed, per path of either run.
WITH vectors AS (
    SELECT DISTINCT path, run_id, features,
           coalesce(len(features) = 1280
                    AND len(list_filter(features, lambda x: isnan(x))) = 0
                    AND len(list_filter(features, lambda x: x <> 0)) > 0, false) AS usable
    FROM image_features
    WHERE extractor = 'deep_v1'
), paired AS (
    SELECT coalesce(a.path, b.path) AS path, a.run_id AS old_run, b.run_id AS new_run,
           a.features AS old, b.features AS new, a.usable AS old_usable, b.usable AS new_usable
    FROM (SELECT * FROM vectors WHERE run_id = 2026040100017) a
    FULL JOIN (SELECT * FROM vectors WHERE run_id = 2026070900031) b ON a.path = b.path
)
SELECT path,
       CASE WHEN old_run IS NULL THEN 'gained'
            WHEN new_run IS NULL THEN 'lost'
            WHEN old_usable AND new_usable AND old = new THEN 'same'
            WHEN old_usable AND new_usable THEN 'moved'
            WHEN new_usable THEN 'repaired'
            WHEN old_usable THEN 'broken'
            ELSE 'unusable' END AS status,
       CASE WHEN old_usable AND new_usable
            THEN list_cosine_similarity(old::DOUBLE[], new::DOUBLE[]) END AS cosine
FROM paired
