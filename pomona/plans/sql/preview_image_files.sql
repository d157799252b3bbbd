-- First twenty distinct paths with their current time and size.
SELECT path, modificationTime, length FROM (
    SELECT path, modificationTime, length,
           row_number() OVER (PARTITION BY path ORDER BY modificationTime DESC) AS rn
    FROM image_files)
WHERE rn = 1 ORDER BY path LIMIT 20
