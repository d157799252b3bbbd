-- Parent-folder label of every distinct path.
SELECT DISTINCT path, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS label FROM image_files
