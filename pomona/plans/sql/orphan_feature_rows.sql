-- Paths present only among feature rows or only among listed *.jpg files.
WITH files AS (
    SELECT DISTINCT path FROM image_files
    WHERE regexp_extract(path, '([^/]*)$', 1) LIKE '%.jpg'
      AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
      AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
), feats AS (SELECT DISTINCT path FROM image_features)
SELECT path, 'feature_only' AS side FROM feats WHERE path NOT IN (SELECT path FROM files)
UNION ALL
SELECT path, 'file_only' AS side FROM files WHERE path NOT IN (SELECT path FROM feats)
