-- Archive files with one of six image extensions, with folder and folder size.
WITH img AS (
    SELECT file_id, path, phash, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
           lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\.[^.]*)$', 1)) AS extension
    FROM photo_files
    WHERE lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\.[^.]*)$', 1))
          IN ('.jpg', '.jpeg', '.png', '.webp', '.bmp', '.tiff')
)
SELECT file_id, path, folder, extension, count(*) OVER (PARTITION BY folder) AS folder_files FROM img
