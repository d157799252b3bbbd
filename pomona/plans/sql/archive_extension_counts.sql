-- Files, hashed files, empty files and bytes per lower-cased extension.
SELECT lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\.[^.]*)$', 1)) AS extension,
       count(*) AS files, count(phash) AS hashed, count(*) FILTER (WHERE size = 0) AS empty,
       sum(size)::BIGINT AS total_bytes,
       lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\.[^.]*)$', 1))
           IN ('.jpg', '.jpeg', '.png', '.webp', '.bmp', '.tiff') AS image
FROM photo_files GROUP BY 1
