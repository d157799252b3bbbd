-- Found, readable, unreadable, kept and dropped image files per folder and overall.
WITH img AS (
    SELECT file_id, path, phash, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
           lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\.[^.]*)$', 1)) AS extension
    FROM photo_files
    WHERE lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\.[^.]*)$', 1))
          IN ('.jpg', '.jpeg', '.png', '.webp', '.bmp', '.tiff')
),
per AS (
    SELECT folder, count(*) AS found, count(phash) AS readable, count(*) - count(phash) AS unreadable,
           least(count(phash), 5) AS kept, count(phash) - least(count(phash), 5) AS dropped
    FROM img GROUP BY folder
)
SELECT folder, found, readable, unreadable, kept, dropped FROM per
UNION ALL
SELECT NULL, sum(found)::BIGINT, sum(readable)::BIGINT, sum(unreadable)::BIGINT, sum(kept)::BIGINT, sum(dropped)::BIGINT FROM per
