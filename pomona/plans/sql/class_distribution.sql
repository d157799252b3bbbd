-- Distinct *.jpg paths per parent-folder label.
SELECT regexp_extract(path, '([^/]*)/[^/]*$', 1) AS label, count(DISTINCT path) AS files
FROM image_files
WHERE regexp_extract(path, '([^/]*)$', 1) LIKE '%.jpg'
  AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
  AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
GROUP BY 1 ORDER BY 1
