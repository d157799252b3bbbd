WITH visits AS (
    SELECT CAST(extracted_at AS DATE) AS batch_day, path, count(*) AS merged, max(extracted_at) AS newest
    FROM (SELECT DISTINCT * FROM image_features WHERE extractor = 'deep_v1')
    GROUP BY ALL
), known AS (
    SELECT *, min(batch_day) OVER (PARTITION BY path) AS first_day FROM visits
)
SELECT batch_day,
       CAST(sum(merged) AS BIGINT) AS rows_merged,
       count(*) FILTER (WHERE batch_day > first_day) AS paths_replaced,
       (epoch_us((SELECT max(newest) FROM known)) - epoch_us(max(newest))) / 1e6 AS seconds_behind
FROM known
GROUP BY batch_day
