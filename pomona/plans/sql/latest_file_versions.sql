-- Current row of every path plus its number of distinct modification times.
SELECT path, modificationTime, length, content, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modificationTime DESC) AS rn,
           count(DISTINCT modificationTime) OVER (PARTITION BY path) AS versions
    FROM image_files)
WHERE rn = 1
