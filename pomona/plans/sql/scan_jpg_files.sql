-- Current non-empty *.jpg files with their bytes and parent-folder label.
SELECT path, modificationTime, length, content, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS label FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modificationTime DESC) AS rn
    FROM image_files
    WHERE regexp_extract(path, '([^/]*)$', 1) LIKE '%.jpg'
      AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
      AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
      AND length > 0)
WHERE rn = 1
