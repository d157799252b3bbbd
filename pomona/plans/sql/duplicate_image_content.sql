-- Current non-empty files whose bytes equal those of another path.
WITH cur AS (
    SELECT path, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS label, content FROM (
        SELECT *, row_number() OVER (PARTITION BY path ORDER BY modificationTime DESC) AS rn FROM image_files)
    WHERE rn = 1 AND length > 0
), g AS (
    SELECT content, count(*) AS group_size, count(DISTINCT label) AS group_labels, min(path) AS first_path
    FROM cur GROUP BY content HAVING count(*) >= 2
)
SELECT c.path, c.label, g.group_size, g.group_labels, g.first_path FROM cur c JOIN g USING (content)
