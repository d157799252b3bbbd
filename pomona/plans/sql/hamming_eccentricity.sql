-- Summed Hamming distance of each readable image file to its folder.
WITH img AS (
    SELECT file_id, path, phash, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
           lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\.[^.]*)$', 1)) AS extension
    FROM photo_files
    WHERE lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\.[^.]*)$', 1))
          IN ('.jpg', '.jpeg', '.png', '.webp', '.bmp', '.tiff')
), r AS (SELECT * FROM img WHERE phash IS NOT NULL)
SELECT a.file_id, a.folder, sum(bit_count(xor(a.phash[1], b.phash[1]))::INTEGER + bit_count(xor(a.phash[2], b.phash[2]))::INTEGER
           + bit_count(xor(a.phash[3], b.phash[3]))::INTEGER + bit_count(xor(a.phash[4], b.phash[4]))::INTEGER)::BIGINT AS total_distance, count(*) AS folder_readable
FROM r a JOIN r b ON a.folder = b.folder
GROUP BY a.file_id, a.folder
