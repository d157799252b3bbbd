-- Files per label after collapsing ASCII whitespace runs, with raw spellings.
WITH p AS (SELECT DISTINCT path, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS raw FROM image_files)
SELECT regexp_replace(raw, '[ 	
]+', ' ', 'g') AS label,
       count(DISTINCT raw) AS raw_spellings, count(*) AS files
FROM p GROUP BY 1
