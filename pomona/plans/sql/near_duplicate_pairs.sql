-- Pairs of readable image files in one folder at Hamming distance 8 or less.
WITH img AS (
    SELECT file_id, path, phash, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
           lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\.[^.]*)$', 1)) AS extension
    FROM photo_files
    WHERE lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\.[^.]*)$', 1))
          IN ('.jpg', '.jpeg', '.png', '.webp', '.bmp', '.tiff')
)
SELECT * FROM (
    SELECT a.folder, a.file_id AS file_id_a, b.file_id AS file_id_b,
           (bit_count(xor(a.phash[1], b.phash[1]))::INTEGER + bit_count(xor(a.phash[2], b.phash[2]))::INTEGER
           + bit_count(xor(a.phash[3], b.phash[3]))::INTEGER + bit_count(xor(a.phash[4], b.phash[4]))::INTEGER)::INTEGER AS distance
    FROM img a JOIN img b ON a.folder = b.folder AND a.file_id < b.file_id
    WHERE a.phash IS NOT NULL AND b.phash IS NOT NULL)
WHERE distance <= 8
